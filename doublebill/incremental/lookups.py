"""Key lookups that use predicate pushdown on tables sorted by user.

A batch's user ids are pushed down to the Parquet reader, which uses the page index to skip other users' pages. The scan
therefore scales with the batch size, at about one page per user, regardless of how much history the table holds.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from doublebill.scratch import MaterializedTable
from doublebill.session import default_settings
from doublebill.sources.store import Store, Table

# Maximum number of user ids to push down. Larger batches fall back to a single full table scan.
MAX_NAMED_USERS = 65_536
# User ids are split into roughly LISTS IN lists. Spark pushes down individual values for lists of up to SHORT_LIST
# entries. For longer lists it pushes only the min and max, unless the threshold is raised to LONG_LIST.
LISTS, SHORT_LIST, LONG_LIST = 64, 10, 256
# Minimum table rows per requested user for long IN lists to be worth pushing down. Smaller tables are faster to scan.
ROWS_PER_NAME = 2000

LOOKUP_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": LONG_LIST,
    # Dictionary filtering would decode a row group's user dictionary once for every pushed-down value.
    "parquet.filter.dictionary.enabled": "false",
}

# A filter takes the stored DataFrame and an optional callable that returns its row count without a scan.
Filter = Callable[..., DataFrame]


def lookup_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables page skipping for large user sets. It reduces I/O; results are the same."""
    return default_settings(spark, LOOKUP_SETTINGS)


def lookup_rows(store: Store, table: Table, row_filter: Filter) -> DataFrame:
    """Return the table's current rows that match ``row_filter``. The filter gets the row count from the store."""
    return store.read(
        table, only=lambda df: row_filter(df, lambda: store.length(table))
    )


def build_key_filter(keys: MaterializedTable, columns: Sequence[str]) -> Filter:
    """Build a filter that semi-joins stored rows with ``keys`` on ``columns``, which must include ``user_id``."""
    user_filter = build_user_pushdown_filter(
        keys.table, keys.counted if len(columns) == 1 else None
    )
    return lambda df, get_row_count=None: user_filter(df, get_row_count).join(
        keys.lookup, list(columns), "left_semi"
    )


def build_user_pushdown_filter(keys: DataFrame, count: int | None = None) -> Filter:
    """Build a pushdown filter that keeps all rows for the users in ``keys``, and possibly other rows too.

    If the user ``count`` is given and exceeds the pushdown limit, the user ids are not collected to the driver.
    """
    if count is not None and count > MAX_NAMED_USERS:
        return lambda df, get_row_count=None: df
    users = sorted(
        user
        for (user,) in keys.select("user_id")
        .dropna()
        .distinct()
        .take(MAX_NAMED_USERS + 1)
    )
    list_size = min(max(len(users) // LISTS, SHORT_LIST), LONG_LIST)

    def filter_by_users(
        df: DataFrame, get_row_count: Callable[[], int] | None = None
    ) -> DataFrame:
        get_row_count = get_row_count or df.count
        if len(users) > MAX_NAMED_USERS or (
            list_size > SHORT_LIST and get_row_count() < ROWS_PER_NAME * len(users)
        ):
            return df
        return df.filter(
            _build_binary_search_predicate(users, list_size) if users else "false"
        )

    return filter_by_users


def _build_binary_search_predicate(users: Sequence[int], longest: int) -> str:
    """Build a SQL predicate that binary-searches sorted ``users``, so each row is tested against one short IN list."""
    if len(users) <= longest:
        return f"user_id IN ({', '.join(f'{user}L' for user in users)})"
    mid = len(users) // 2
    lower = _build_binary_search_predicate(users[:mid], longest)
    upper = _build_binary_search_predicate(users[mid:], longest)
    return (
        f"(user_id < {users[mid]}L AND {lower} OR user_id >= {users[mid]}L AND {upper})"
    )
