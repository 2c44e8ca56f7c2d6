"""Preprocessed baskets that later runs read instead of parsing the movie catalog and ratings log again."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from doublebill.sources.store import Store, Table

# One row per movie, with its latest title and the line number of its first occurrence.
FILMS = Table("films", "line_no long, movie_id long, title string, genres string")
# Each user's movie IDs in ascending order, with the line number of the user's first rating of each.
# Line numbers are kept per movie because limiting the movies changes which users appear first.
BASKETS = Table(
    "baskets", "user_id long, first_line long, films array<long>, lines array<long>"
)


def read_prepared(store: Store, table_name: str) -> DataFrame:
    """Read ``FILMS`` as ``movies``, or explode ``BASKETS`` into ``ratings``: one row per watch, no rating values."""
    if table_name == "movies":
        return store.read(FILMS)
    watches = store.read(BASKETS).select(
        "user_id", inline(arrays_zip("films", "lines"))
    )
    return watches.select("lines", "user_id", "films").toDF(
        "line_no", "user_id", "movie_id"
    )
