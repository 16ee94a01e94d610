"""Preparing training text for language models at corpus scale.

One module per operator: quality scoring, benchmark decontamination, personal
data, byte-pair encoding, near-duplicate groups, a hidden Markov language
model, exact nearest vectors, licence detection, repeated passages, main text
of web pages, toxicity, importance resampling and a comparison of sources. Operators take DataFrames and return DataFrames or columns;
``queries`` holds the jobs that apply them to whole tables in a data folder.
"""
