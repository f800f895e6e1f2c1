"""Column expressions built only from Spark's built-in functions.

Everything here stays inside the JVM and whole-stage code generation; no
Python UDF is involved.
"""

from quarry.functions.text import (
    before_first_tab,
    delimiter_tokens,
    full_match,
    java_split,
    nonword_tokens,
    replace_commas,
    whitespace_tokens,
)

__all__ = [
    "before_first_tab",
    "delimiter_tokens",
    "full_match",
    "java_split",
    "nonword_tokens",
    "replace_commas",
    "whitespace_tokens",
]
