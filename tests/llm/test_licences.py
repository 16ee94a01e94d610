"""Licences of whole licence files, and of headers in files that speak of permissions elsewhere."""

from __future__ import annotations

from pathlib import Path

from starkeep.llm.licences import find_licences

TEXTS = Path(__file__).parent / "licence_texts"
#: Made up for the test.
TALK = "The server checks every permission of the user before a license key is handed out to the client program.\n" * 3
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation, either
# version 3 of the License, or (at your option) any later version.
"""


def test_licence_files_and_headers(spark):
    files = [
        ("a/LICENSE", (TEXTS / "Apache-2.0.txt").read_text()),
        ("a/src/main.py", "print(1)"),
        ("b/COPYING", (TEXTS / "GPL-3.0.txt").read_text()),
        ("b/main.py", None),
        ("c/header.py", f"# Released under the MIT License.\n{TALK}"),
        ("c/sentence.txt", f"{TALK.strip()} Released under the MIT License. {TALK}".replace("\n", " ")),
        ("c/wrapped.py", GPL_HEADER + TALK),
        ("c/talk.py", TALK),
    ]
    found = {row.path: (row.licence, row.found_in, row.inherited) for row in find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("Apache-2.0", "a/LICENSE", False),
        "a/src/main.py": ("Apache-2.0", "a/LICENSE", True),
        "b/COPYING": ("GPL-3.0", "b/COPYING", False),
        "b/main.py": ("GPL-3.0", "b/COPYING", True),
        "c/header.py": ("MIT", "c/header.py", False),
        "c/sentence.txt": ("MIT", "c/sentence.txt", False),
        "c/wrapped.py": ("GPL-3.0", "c/wrapped.py", False),
        "c/talk.py": (None, None, False),
    }
