"""Column expressions. All are built from Spark's own functions, so they run
inside whole-stage code generation instead of Python."""

from starkeep.functions.sales import cast_to_string, model_category, revenue_per_unit
from starkeep.functions.numbers import lenient_number, is_number_text

__all__ = [
    "cast_to_string",
    "model_category",
    "revenue_per_unit",
    "lenient_number",
    "is_number_text",
]
