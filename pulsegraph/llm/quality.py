"""Quality rules: a table of thresholds compiled into one projection of SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.once import evaluate_once
from pulsegraph.llm.words import words

SYMBOLS = "#*$%&|<>"
SPACE_CHARS = " \t\n\x0b\x0c\r"

#: Very common short words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the be to of and a in that have it for on with as at this by from or an is was are not "
    "le la les de des du et un une en est que qui dans pour pas sur au avec par ce il on ne se "
    "der die das und ist nicht ein eine den dem von zu mit sich auf für im auch es an "
    "el los las del y por con para no su lo al como más o se"
).split()
#: Codes of these languages, and of no known language.
STOP_WORD_LANGUAGES = "en eng fr fra fre de deu ger es spa und".split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``least <= measure <= most``; a missing bound is open."""

    measure: str
    least: float | None = None
    most: float | None = None

    def passed(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.least is not None:
            ok = ok & (value >= self.least)
        if self.most is not None:
            ok = ok & (value <= self.most)
        return ok


#: Ratios are per word or per line, so texts of any length are judged alike.
RULES = (
    Rule("n_words", least=50),
    Rule("repeat_ratio", most=0.5),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_ratio", most=0.3),
    Rule("dup_line_ratio", most=0.5),
    Rule("stop_ratio", least=0.03),
)


def _has_stop_words(docs: DataFrame) -> Column:
    """Whether common words can be told in a text: always, unless ``lang`` names a language without a list."""
    if "lang" not in docs.columns:
        return F.lit(True)
    code = F.lower(F.regexp_extract(F.col("lang").cast("string"), "^[A-Za-z]+", 0))
    return F.coalesce(code.isin("", *STOP_WORD_LANGUAGES), F.lit(True))


def measured(docs: DataFrame, *carried: str) -> DataFrame:
    """``docs`` reduced to ``doc_id`` and the counts and ratios that rules may test.

    ``n_repeat_words`` counts the words inside any window of three words that
    occurs at least twice in the text. Windows are compared by a 64-bit hash;
    sorting the hashes with their positions brings equal ones together.
    ``stop_ratio`` is null, and breaks no rule, where ``lang`` names a language
    whose common words are not listed.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE_CHARS, "") != "")
    base = docs.select(
        *carried,
        "doc_id",
        words(F.col("text")).alias("w"),
        F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _has_stop_words(docs).alias("listed"),
    )
    window = F.transform(
        F.slice("w", F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)),
    )
    hashed = base.select(
        *carried,
        "doc_id",
        "word_chars",
        "n_symbols",
        F.size("w").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("listed"), F.size(F.filter("w", lambda x: F.lower(x).isin(STOP_WORDS)))).alias("n_stop_words"),
        window.alias("h"),
    )
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    sorted_ = hashed.withColumn(
        "s", F.when(repeats, F.sort_array(F.transform("h", lambda x, i: F.struct(x.alias("x"), i.alias("i")))))
    ).drop("h")
    equal = lambda e, j: F.coalesce(F.get("s", j)["x"] == e["x"], F.lit(False))
    twice = F.filter("s", lambda e, j: equal(e, j + 1) | (equal(e, j - 1) & (j > 0)))
    placed = sorted_.withColumn("p", F.sort_array(F.transform(twice, lambda e: e["i"]))).drop("s")
    covered = F.aggregate(
        F.transform("p", lambda v, k: F.least(F.lit(3), F.coalesce(F.get("p", k + 1) - v, F.lit(3)))), F.lit(0), lambda a, x: a + x
    )
    ratio = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("p").select(
        "*",
        ratio("n_repeat_words", "n_words").alias("repeat_ratio"),
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        F.when(F.col("n_stop_words").isNotNull(), ratio("n_stop_words", "n_words")).alias("stop_ratio"),
    )


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *carried: str) -> DataFrame:
    """The measures of every document, ``failed`` (the measures whose rule it broke) and ``kept``.

    A null text counts as empty; it has no words and fails a minimum length.
    Repeated rows are judged one by one, an empty table gives no rows, and other
    columns of ``docs`` are not read, but for those ``carried`` along.
    """
    failed = F.filter(F.array(*(F.when(~r.passed(), F.lit(r.measure)) for r in rules)), lambda x: x.isNotNull())
    return measured(docs, *carried).withColumn("failed", failed).withColumn("kept", F.size("failed") == 0)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, columns unchanged."""
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), F.col("text").alias("text"), *(c for c in docs.columns if c == "lang"))
    return evaluate_once(judged(whole, rules, "row"), ["row"], kept=F.col("kept")).where("kept").select("row.*")
