"""Deduplicate and filter social posts, and extract their hashtags and mentions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lexmill.functions.characters import NON_SPACE
from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.functions.tokens import tokenize
from lexmill.plans.ranking import top_per_group


def get_latest_versions(posts: DataFrame, condition: Column | None = None) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the version with the latest ``scraped_at`` if it meets ``condition``.

    The filter cannot be pushed down, because a later version that fails it must still supersede an
    earlier one. To reduce shuffle size, such a version is shuffled with only its key and timestamp.
    """
    if condition is None:
        return top_per_group(posts, ["post_id"], [F.desc("scraped_at")], 1).drop("rank")
    masked = posts.select(
        "post_id", "scraped_at", F.when(condition, F.struct("*")).alias("fetch")
    )
    return get_latest_versions(masked).where(F.isnotnull("fetch")).select("fetch.*")


def matches(
    terms: Sequence[str] = (), language: str | None = None, author: str | None = None
) -> Column:
    """Return whether a post contains all ``terms`` (case-insensitive) and has the language and author, if given."""
    conditions = [
        F.col(name) == value
        for name, value in {"lang": language, "username": author}.items()
        if value
    ]
    conditions += [F.lower("tweet").contains(term.lower()) for term in terms]
    return reduce(operator.and_, conditions, F.lit(True))


def get_most_recent_posts(posts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent posts. Those with a null ``created_at`` sort last."""
    return posts.orderBy(F.desc_nulls_last("created_at"), F.desc("post_id")).limit(
        limit
    )


def select_existing_columns(
    df: DataFrame, columns: Sequence[str], lowercase: bool = False
) -> DataFrame:
    """Select the given columns or nested fields, skipping missing ones, optionally as lowercase strings."""
    existing_columns = [
        name for name in columns if _has_field(df.schema, name.split("."))
    ]
    if not lowercase:
        return df.select(existing_columns)
    return df.select(
        [
            F.lower(F.col(name).cast("string")).alias(name.split(".")[-1])
            for name in existing_columns
        ]
    )


def _has_field(data_type: DataType, path: list[str]) -> bool:
    if not path:
        return True
    if not isinstance(data_type, StructType) or path[0] not in data_type.names:
        return False
    return _has_field(data_type[path[0]].dataType, path[1:])


def tags(text: ColumnOrName) -> Column:
    """Extract the whitespace-delimited tokens that start with ``#`` or ``@``, without normalizing them."""
    return tokenize(text, rf"[#@](?<!{NON_SPACE}[#@]){NON_SPACE}*")


def tag_type(tag: ColumnOrName) -> Column:
    """Classify a tag as ``hashtag`` or ``mention``."""
    return F.when(as_column(tag).startswith("#"), "hashtag").otherwise("mention")
