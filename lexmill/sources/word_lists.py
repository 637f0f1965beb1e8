"""Load the dictionaries and rules that parameterize jobs from the ``word_lists`` table."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.presets import CleaningRules
from lexmill.sources.tables import read_table

# Rules are compiled into column expressions, which only scales to short lists. Longer lists use a join.
MAX_RULES = 10_000


def read_word_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a word list of any size as a DataFrame with ``term`` and ``mapped`` columns."""
    return (
        read_table(spark, data_dir, "word_lists")
        .where(F.col("list_name") == name)
        .select("term", "mapped")
    )


def load_rule_lists(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, dict[str, str]]:
    """Collect short rule lists to the driver, keyed by name, each as a mapping in entry order."""
    rules_df = read_table(spark, data_dir, "word_lists").where(
        F.col("list_name").isin(*names)
    )
    entries = rules_df.orderBy("entry_no").limit(len(names) * MAX_RULES + 1).collect()
    for name, size in Counter(entry.list_name for entry in entries).items():
        if size > MAX_RULES:
            raise ValueError(f"The list {name} holds more than {MAX_RULES} rules.")
    return {
        name: {entry.term: entry.mapped for entry in entries if entry.list_name == name}
        for name in names
    }


def stop_words(spark: SparkSession, data_dir: str, language: str) -> tuple[str, ...]:
    """Load the stop words from the ``stop_<language>`` list."""
    name = f"stop_{language}"
    return tuple(load_rule_lists(spark, data_dir, name)[name])


def load_cleaning_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    """Load the rules for cleaning English text."""
    lists = load_rule_lists(
        spark,
        data_dir,
        "symbols",
        "contractions",
        "replacements",
        "glued",
        "latex",
        "stop_en",
    )
    stop_list = lists.pop("stop_en")
    return CleaningRules(**lists, stop_words=stop_list)
