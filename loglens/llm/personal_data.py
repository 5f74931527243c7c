r"""Find personal data in texts: patterns propose spans, checks confirm them, context scores them.

Everything is a Spark SQL expression. A pattern's matches are located by splitting the text at
them: the lengths of the gaps and of the matches add up to code point positions.

Patterns start where no character of their first run stands before (or, with ``\G``, at the end of
the last match) and take runs possessively. That finds the same leftmost matches as the plain
patterns, in time linear in the text even where a run is very long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import read_table

# A span is kept when its score reaches LEAST_SCORE; a context word within CONTEXT code points
# before it adds CONTEXT_SCORE.
LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.3
CONTEXT = 40
# Spans are gathered in groups of so many matches, as each step copies what its group has so far.
GROUP = 256

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. Kinds with a base score below LEAST_SCORE need a context word."""

    name: str
    pattern: str
    score: float
    context: str
    sign: str  # a character class that every match holds; texts without it are skipped


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        r"(?i)\b(?:e-?mail|mail|contact|write)\b",
        "@",
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        r"(?i)\b(?:ip|address|host|server)\b",
        "[0-9]",
    ),
    Kind(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        0.8,
        r"(?i)\b(?:card|visa|credit|debit|payment)\b",
        "[0-9]",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, r"(?i)\b(?:phone|tel|call|mobile|fax)\b", "[+]"),
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9].{4})(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
        0.8,
        r"(?i)\b(?:iban|account|bank|konto)\b",
        "[0-9]",
    ),
    Kind(
        "ssn",
        r"[0-9]{3}-(?<![0-9-].{4})(?<!000-|666-|9..-)(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.4,
        r"(?i)\b(?:ssn|social security|tax id)\b",
        "[0-9]",
    ),
    Kind(
        "national_phone",
        r"(?=[(0-9])(?<![0-9+().-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        0.4,
        r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax)\b",
        "[0-9]",
    ),
)
# Kinds whose confirmed matches are always kept; their base scores reach LEAST_SCORE.
BASE_KINDS = ("email", "ip", "card", "phone")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1)
        if place % 2:
            digit = F.translate(digit, "0123456789", "0246813579")  # digit sums of the doubled digits
        total = total + digit.cast("int")
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number of 15 to 34 characters leaves 1 modulo 97."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4)), "")

    def step(rest: Column, ch: Column) -> Column:
        letter = (rest * 100 + F.ascii(ch) - 55) % 97
        return F.when(ch == "", rest).when(ch <= "9", (rest * 10 + F.ascii(ch) - 48) % 97).otherwise(letter)

    return F.length(compact).between(15, 34) & (F.aggregate(turned, F.lit(0), step) == 1)


def confirmed(name: str, value: Column) -> Column:
    """Whether a match of the kind passes its check of ranges, digit counts or check digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if name == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if name == "card":
        return luhn_valid(digits)
    if name == "phone":
        return F.length(digits).between(10, 15)
    if name == "iban":
        return mod97_valid(value)
    return value.isNotNull()


def spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind: (start, rank, end, kind, score), in code points, end exclusive."""
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"),
        F.split(text, kind.pattern, -1).alias("gap"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")

    def step(state: Column, pair: Column) -> Column:
        # The last gap has no match after it: its value is null and adds no span.
        value, start = pair["value"], state["at"] + F.length(pair["gap"])
        end = start + F.length(value)
        before = F.substring(F.concat(state["tail"], pair["gap"]), -CONTEXT, CONTEXT)
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            score.alias("score"),
        )
        keep = confirmed(kind.name, value) & (score >= LEAST_SCORE)
        return F.struct(
            end.alias("at"),
            F.substring(F.concat(before, value), -CONTEXT, CONTEXT).alias("tail"),
            F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def group(state: Column, some: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), state["tail"].alias("tail"), none.alias("spans"))

        def add(end: Column) -> Column:
            return F.struct(
                end["at"].alias("at"), end["tail"].alias("tail"), F.concat(state["spans"], end["spans"]).alias("spans")
            )

        return F.aggregate(some, begin, step, add)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("spans"))
    firsts = F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(GROUP))
    groups = F.transform(F.array(pairs), lambda p: F.transform(firsts, lambda i: F.slice(p, i + 1, F.lit(GROUP))))
    spans = F.aggregate(F.flatten(groups), begin, group, lambda state: state["spans"])
    return F.when(text.rlike(kind.sign), spans).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "findings") -> DataFrame:
    """Add ``out``: all spans of personal data in ``text``, ordered by start, then kind.

    Each span has start, rank (place of its kind in KINDS), end, kind and score. Null and empty
    texts have no spans. Other columns pass through.
    """
    found = [spans_of(F.col(text), rank, kind) for rank, kind in enumerate(KINDS)]
    return docs.withColumn(out, F.array_sort(F.concat(*found)))


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )
