"""Allow or block pages by rules on their address.

A rule is a text such as ``example.net/en/``: it covers that host and all its
subdomains where the path starts with the rule's. ``*`` stands for any text, and a
rule that begins with ``*`` may match anywhere. Rules are filed under the rarest
word that every matching address must contain; an address looks up its own words
and runs the regular expressions of the rules found there, and of no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.common import saved
from cabstar.sources.files import read_table

# Words of a rule with a fixed character on both sides, which therefore are whole
# words of any address the rule matches.
_WHOLE_WORD = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*]|$)"
_PUNCTUATION = r"([\x21-\x29\x2B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_regex(rule: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(rule, _PUNCTUATION, r"\\$1"), r"\*", ".*")
    return F.concat(F.when(rule.startswith("*"), F.lit("(?s)^")).otherwise(F.lit(r"(?s)^(?:[^/]*\.)?")), escaped)


def rule_index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Each rule with its regular expression, filed under its rarest word.

    ``words`` has one row per word of each address. Rules without a whole word are
    filed under the empty word, which every address looks up.
    """
    own = rules.select("rule", "verdict", _rule_regex(F.col("rule")).alias("regex"),
                       F.explode_outer(F.regexp_extract_all("rule", F.lit(_WHOLE_WORD), 0)).alias("word"))
    used = words.join(own.select("word").distinct(), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("uses"))
    rarity = F.struct(F.coalesce("uses", F.lit(0)), "word")
    return own.join(used, "word", "left").groupBy("rule", "verdict", "regex").agg(
        F.coalesce(F.min_by("word", rarity), F.lit("")).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Judge every page by the most specific rule that matches its address.

    ``rules`` has the columns ``rule`` and ``verdict``. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (NULL if none matches) and ``verdict``. Rules on hosts come
    before rules that begin with ``*``; then the longest wins, then the smallest by
    text. An address that is NULL or has no ``://`` has an empty host and path.
    Repeated pages are judged alike, a NULL or empty rule matches nothing, and an
    empty table gives no rows. Other columns of ``pages`` are ignored.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    addresses = split.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    found = F.array_distinct(F.concat(F.array(F.lit("")), F.split("address", "[^A-Za-z0-9]+")))
    words = addresses.select("host", "path", "address", F.explode(found).alias("word"))
    index = rule_index(rules.where("rule <> ''").distinct(), words)
    matched = words.join(index, "word").where(F.regexp_like("address", F.col("regex")))
    preference = F.struct(F.col("rule").startswith("*"), -F.length("rule"), "rule", "verdict")
    # Stored, so that the join can split an address that very many pages have.
    best = saved(matched.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), preference).alias("best")), "matched-rules")
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


# Whole hosts and paths that the corpus takes or leaves, and pages without an article.
CORPUS_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
                ("*/login/*", "block"), ("*/cart/*", "block"), ("*casino*", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages judged by the corpus rules; ``rule`` names a host rule only, ``matched`` any rule."""
    rules = spark.createDataFrame(CORPUS_RULES, "rule string, verdict string")
    judged = judge_urls(read_table(spark, data_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", F.when(~F.col("rule").startswith("*"), F.col("rule")).alias("rule"),
                         "verdict", F.col("rule").alias("matched"))
