"""Quality rules for documents, with stricter limits on hosts that often break them.

Rules count words, symbols, capitals and repetitions of each text. One bad page says
little about its host, and a small host's failure rate says little about its next page, so
the rates are shrunk: the hosts' own rates give a beta prior, and a host fails if its
posterior lies well above the mean of all. Documents of failing hosts are held to the strict limit of each
rule, all others to the usual one; a clean document stays wherever it comes from.

Everything is a column expression, a grouped sum or a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.llm.staging import staged

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
FAILING_ODDS = 3.0  # a failing host's odds of a bad page are more than so many times the mean's,
SURE = 2.0  # even so many standard deviations below its estimate
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """A document fails if ``metric`` is more than a share of ``per``."""

    metric: str
    per: str
    usual: float
    strict: float

    def broken(self, limit: Column | float) -> Column:
        return F.col(self.metric) > limit * F.col(self.per)


#: A line that opens and closes a page of three is no fault, so repeated lines get a wide limit.
RULES = (
    Rule("n_symbols", "n_words", 0.1, 0.05),
    Rule("n_dup_lines", "n_lines", 0.5, 0.4),
    Rule("n_repeat_words", "n_words", 0.4, 0.3),
    Rule("n_capitals", "word_chars", 0.4, 0.25),
)


def _windows(words: Column) -> Column:
    """A hash of each run of three words."""
    runs = F.size(words) - 2
    pairs = F.zip_with(F.slice(words, 1, runs), F.slice(words, 2, runs), lambda a, b: F.xxhash64(a, b))
    return F.when(runs > 0, F.zip_with(pairs, F.slice(words, 3, runs), lambda a, b: F.xxhash64(a, b))).otherwise(
        F.array().cast("array<bigint>"))


def text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``METRICS`` of a text column, which is dropped; a null text has no words.

    ``word_chars`` counts characters in words, ``n_lines`` lines with a word, ``n_dup_lines`` those equal
    to an earlier one, and ``n_repeat_words`` words in three-word runs that occur at least twice.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES[:-1], " " * 5), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counted = docs.withColumns({"_words": words, "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "_runs": _windows(F.col("_words"))}).drop("_words", "_lines", text_col)
    # Sorted with their places, equal runs are neighbours. Most texts repeat none and skip the sort.
    ordered = counted.withColumn("_runs", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))))

    def run_at(place: Column) -> Column:
        return F.get(F.col("_runs"), place)["run"]

    again = F.filter("_runs", lambda run, n: F.coalesce(run["run"] == run_at(n + 1), F.lit(False))
                     | F.coalesce(run["run"] == run_at(n - 1), F.lit(False)))
    places = ordered.withColumn("_runs", F.sort_array(F.transform(again, lambda run: run["at"])))
    new_words = F.transform("_runs", lambda at, n: F.least(
        F.lit(3), F.coalesce(F.get(F.col("_runs"), n + 1) - at, F.lit(3))))
    repeated = F.aggregate(new_words, F.lit(0), lambda words_, new: words_ + new)
    return places.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop("_runs")


def host_verdicts(checked: DataFrame) -> DataFrame:
    """``host``, its shrunk ``failure_rate`` and whether it is ``failing``, from rows of ``host`` and ``failed``.

    The strength of the prior follows from how far the hosts' rates differ beyond chance.
    """
    n, rate = F.col("n"), F.col("k") / F.col("n")
    hosts = checked.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum("k").alias("k"),
                      F.sum(n * n / F.lit(1.0)).alias("squares"), F.sum(n * rate * rate).alias("rates")).first()
    if not total["hosts"]:
        return hosts.select("host", F.lit(0.0).alias("failure_rate"), F.lit(False).alias("failing"))
    mean, others = total["k"] / total["n"], total["hosts"] - 1
    beyond_chance = (total["rates"] - total["n"] * mean**2) / max(mean * (1 - mean), 1e-12) - others
    alike = beyond_chance / max(total["n"] - total["squares"] / total["n"] - others, 1.0)
    strength = 1 / min(max(alike, 1e-6), 1.0) - 1
    shrunk = (F.col("k") + mean * strength) / (n + strength)
    lowest = shrunk - SURE * F.sqrt(shrunk * (1 - shrunk) / (n + strength + 1))
    return hosts.select("host", shrunk.alias("failure_rate"),
                        (lowest * (1 - mean) > FAILING_ODDS * mean * (1 - lowest)).alias("failing"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                     carry: list[str] | None = None) -> DataFrame:
    """Judge every document: ``id``, ``carried`` (a struct of the columns in ``carry``), the ``METRICS``,
    ``base_failed``, the host's ``failure_rate`` and ``kept``.

    A text of fewer than 50 words, or with more than half its words in repeated runs, fails at once. Null
    hosts count as one host, and repeated rows are judged alike. An empty table gives an empty result.
    """
    carried = F.struct(*(F.col(f"`{name}`") for name in carry)) if carry else F.lit(True)
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"),
                       carried.alias("carried"))
    measured = text_metrics(rows)
    base = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = F.greatest(*(rule.broken(rule.usual) for rule in RULES))
    measured = staged(measured.withColumns({"base_failed": base, "failed": base | usual}), "quality")
    verdicts = host_verdicts(measured).withColumnRenamed("host", "of_host")
    judged = measured.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    strict = F.greatest(*(rule.broken(rule.strict) for rule in RULES))
    return judged.select("id", "carried", *METRICS, "base_failed", "failure_rate",
                         (~F.col("failed") & ~(F.col("failing") & strict)).alias("kept"))
