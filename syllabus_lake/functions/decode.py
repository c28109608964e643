"""Label decoding shared by the detail layer and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review-state labels by status code (case-sensitive); any other code,
# lower case included, and NULL mean "in progress".
STATE_LABELS = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
}
IN_PROGRESS = "в работе"
APPROVED = STATE_LABELS["AC"]

# Education levels by training period in years, as text: '2' master, '4'
# bachelor, anything else (NULL included) specialist.
MASTER = "магистратура"
BACHELOR = "бакалавриат"
SPECIALIST = "специалитет"


def state_label(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    (first, first_label), *rest = STATE_LABELS.items()
    out = F.when(c == first, F.lit(first_label))
    for k, label in rest:
        out = out.when(c == k, F.lit(label))
    return out.otherwise(F.lit(IN_PROGRESS))


def level_name(period: Column | str) -> Column:
    c = F.col(period) if isinstance(period, str) else period
    return F.when(c == "2", F.lit(MASTER)).when(c == "4", F.lit(BACHELOR)).otherwise(F.lit(SPECIALIST))


def presence_flag(col: Column | str) -> Column:
    """0 when NULL, else 1; an empty text counts as present."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull().cast("int")
