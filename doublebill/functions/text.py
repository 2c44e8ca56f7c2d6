"""String formatting for report sentences, labels and id lists."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat_ws, format_number, lit

# Templates for the pair report, the rule report and chart labels.
PAIR_SENTENCE_TEMPLATE = "%s & %s — watched together by %s users"
RULE_SENTENCE_TEMPLATE = (
    "If a user watches '%s', they also watch '%s' with confidence %s (support=%s)"
)
RULE_LABEL_TEMPLATE = "%s → %s"


def format_template(template: str, *values: Column | str) -> Column:
    """Substitute columns for a template's ``%s`` placeholders. Nulls render as empty strings."""
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value, lit(literal)]
    return concat_ws("", *parts)


def format_two_decimals(ratio: Column | str) -> Column:
    """Format a ratio to two decimal places, rounding its exact binary value: 29/40 gives 0.72 and 37/40 gives 0.93."""
    return format_number(ratio, 2)


def join_with_commas(values: Column | str) -> Column:
    """Join a numeric array into a comma-separated string, preserving element order."""
    values = col(values) if isinstance(values, str) else values
    return array_join(values.cast("array<string>"), ",")
