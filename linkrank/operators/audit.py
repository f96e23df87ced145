"""Checks of raw adjacency text for spacing and characters that change how a line parses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reasons a line is flagged, in the order they are listed.
LINE_REASONS = ("blank", "leading_space", "trailing_space", "double_space", "tab", "carriage_return", "comment")


def line_reasons(value: F.Column) -> F.Column:
    """The reasons that apply to one raw line, in ``LINE_REASONS`` order."""
    blank = F.rtrim(value) == ""
    checks = {
        "blank": blank,
        "leading_space": ~blank & value.startswith(" "),
        "trailing_space": ~blank & value.endswith(" "),
        "double_space": F.trim(value).contains("  "),
        "tab": value.contains("\t"),
        "carriage_return": value.contains("\r"),
        "comment": value.startswith("#"),
    }
    tagged = F.array(*[F.when(checks[name], F.lit(name)) for name in LINE_REASONS])
    return F.filter(tagged, lambda x: x.isNotNull())


def audit_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one reason: line_id, file_name, line_no, value, reasons."""
    flagged = lines.select("line_id", "file_name", "line_no", "value", line_reasons(F.col("value")).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)
