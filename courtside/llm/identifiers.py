"""Find personal data in texts by form, and by the wording that identifiers appear in."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import cut_lineage, read_documents

KINDS = ("email", "ip", "card", "phone", "context")
# A match starts where a run of its characters starts or where the last match ended;
# possessive repeats keep the search linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
FORMS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# Two words of letters, or one that begins a line, then a word that holds a digit or an at sign,
# and groups of digits after it.
CANDIDATE = (
    r"(?:(?<![\p{L}\p{N}])\p{L}{1,32}+[\x20\t,:#=]{1,4}+\p{L}{1,32}+|(?<![^\r\n])[\x20\t*>-]*+\p{L}{1,32}+\.?+)"
    r"[\x20\t:#=]++[\p{L}_.+(-]*+[0-9@][^\s,;\"'<>|]*+(?:\x20[(0-9][0-9().-]++)*+"
)
BLOCK = 64  # numbers that are added up together
LEAST_VALUE = 4  # characters; shorter values are mostly counts and list numbers
LEAD = r"^[\x20\t*>-]*(?:\p{L}+[\x20\t,:#=]+)?\p{L}+\.?[\x20\t:#=]+"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Every second digit from the right doubled, its digits added: the sum ends in zero."""
    digits = F.transform(F.split(F.reverse(digits_of(value)), ""), lambda d: d.cast("int"))
    parts = F.transform(digits, lambda d, k: F.when(k % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits_of(value)).between(14, 19) & passes_luhn(value)
    if kind == "phone":
        return F.length(digits_of(value)).between(10, 15)
    return F.lit(True)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each number.

    An array is copied whenever it grows, so the sums are made in blocks, each
    from the total of those before it.
    """

    def sums(own: Column, start: Column) -> Column:
        return F.aggregate(
            own, F.array(start), lambda found, x: F.concat(found, F.array(F.element_at(found, -1) + x))
        )

    def in_blocks(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(numbers, first, BLOCK))

    def joined_up(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        totals = F.transform(blocks, lambda own: F.aggregate(own, zero, lambda total, x: total + x))
        return once(
            sums(totals, zero),
            lambda starts: F.flatten(
                F.transform(blocks, lambda own, k: F.slice(sums(own, F.get(starts, k)), F.lit(2), F.size(own)))
            ),
        )

    return once(once(numbers, in_blocks), joined_up)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """(kind, start, end, value) of every match, in order; code points, end exclusive.

    Splitting at the matches gives the texts between them, so each match ends
    where the lengths of all up to it add up to.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def spans(values: Column) -> Column:
        # the text after the last match has no value and goes
        before = F.slice(gaps, F.lit(1), F.size(values))
        lengths = F.zip_with(values, before, lambda v, gap: (F.length(v) + F.length(gap)).cast("long"))
        return F.zip_with(
            values,
            running_totals(lengths),
            lambda v, end: F.struct(
                F.lit(kind).alias("kind"), (end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")
            ),
        )

    return once(values, spans)


def base_spans(text: Column) -> Column:
    """All valid matches of the fixed forms, by start, then in the order of KINDS."""

    def found(kind: str, pattern: str) -> Column:
        return F.filter(matches(text, kind, pattern), lambda s: valid(kind, s["value"]))

    return in_order(F.concat(*(found(kind, pattern) for kind, pattern in FORMS.items())))


def has_fixed_form(value: Column) -> Column:
    """Whether a short text holds a valid match of any fixed form."""

    def found(kind: str, pattern: str) -> Column:
        return F.exists(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), lambda v: valid(kind, v))

    return reduce(Column.__or__, (found(kind, pattern) for kind, pattern in FORMS.items()))


def in_order(spans: Column) -> Column:
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return F.transform(
        F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )


def examine(docs: DataFrame) -> DataFrame:
    """(row, doc_id, spans, candidates) of ``docs(doc_id, text)``; most texts have no digit or @ and no cost."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans, candidates = base_spans(text), matches(text, "context", CANDIDATE)
    likely = text.rlike("[0-9@]")
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").alias("doc_id"),
        F.when(likely, spans).otherwise(F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("spans"),
        F.when(likely, candidates).alias("candidates"),
    )


def mentions_of(examined: DataFrame) -> DataFrame:
    """(row, wording, value, start, end, seed): what follows a wording; seeds hold a fixed form."""
    lead = F.regexp_extract("c.value", LEAD, 0)
    start = F.col("c.start") + F.length(lead)
    return (
        examined.select("row", F.explode("candidates").alias("c"))
        .withColumns(
            {
                "wording": F.trim(F.regexp_replace(F.lower(lead), r"[^\p{L}]+", " ")),
                "value": F.regexp_replace("c.value", LEAD, ""),
                "start": start,
                "end": F.col("c.end"),
            }
        )
        .where(F.length("value") >= LEAST_VALUE)
        .withColumn("seed", has_fixed_form(F.col("value")))
        .select("row", "wording", "value", "start", "end", "seed")
    )


def trusted_wordings(mentions: DataFrame, rounds: int, least_seeds: int, least_trust: float) -> DataFrame:
    """Wordings that mostly introduce identifiers.

    On the graph of wordings and the values they introduce, a wording's trust
    is the mean belief in its values, with one disbelieved value added.  The
    belief in a value is 1 for a seed, and a value that a trusted wording
    introduces becomes a seed.  In the first ``rounds`` rounds other values get
    the trust of their best wording; after them only new seeds count, until a
    round trusts no new wording.
    """
    links = cut_lineage(
        mentions.groupBy("wording", "value").agg(F.max(F.col("seed").cast("double")).alias("belief"))
    )
    beliefs = links.groupBy("value").agg(F.max("belief").alias("belief"))
    links = links.select("wording", "value")
    trusted, known, done = F.col("trust") >= least_trust, -1, 0
    while True:
        trust = cut_lineage(
            links.join(beliefs, "value")
            .groupBy("wording")
            .agg((F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.count_if(F.col("belief") == 1).alias("seeds"))
            .where(F.col("seeds") >= least_seeds)
        )
        done += 1
        found = trust.where(trusted).count()
        if done >= rounds and found == known:
            return trust.where(trusted).select("wording")
        known = found if done >= rounds else -1
        told = links.join(trust if done < rounds else trust.where(trusted), "wording")
        beliefs = cut_lineage(
            beliefs.union(told.select("value", F.when(trusted, 1.0).otherwise(F.col("trust"))))
            .groupBy("value")
            .agg(F.max("belief").alias("belief"))
        )


def find_identifiers(
    docs: DataFrame, rounds: int = 3, least_seeds: int = 3, least_trust: float = 0.7
) -> DataFrame:
    """(doc_id, spans) for every row of ``docs(doc_id, text)``; spans are (kind, start, end).

    Emails, IP addresses, card and phone numbers are found by their form.  They
    are the seeds of a search for more: the two words before each seed, or the
    one that begins its line, are a wording, and wordings that introduce at
    least ``least_seeds`` different seeds and little else (trust of
    ``least_trust`` or more) mark whatever else they introduce as identifiers of
    kind ``context``.  Those are seeds in turn.

    Positions are code points, ends exclusive.  A null text has no spans;
    repeated rows are kept; other columns are ignored.
    """
    examined = cut_lineage(examine(docs))
    mentions = mentions_of(examined)
    wordings = trusted_wordings(mentions, rounds, least_seeds, least_trust)
    more = (
        mentions.where(~F.col("seed"))
        .join(wordings, "wording", "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end")).alias("more"))
    )
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(in_order(F.concat("spans", "more")))
    return examined.drop("candidates").join(more, "row", "left").select("doc_id", spans.alias("spans"))


def joined(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def identifier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all spans."""
    fixed = F.filter("spans", lambda s: s["kind"] != "context")
    return find_identifiers(read_documents(spark, source_dir)).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
