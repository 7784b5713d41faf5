"""Personal data: patterns, and terms that give the same persons away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  The corpus then tells which words reveal them: a word that keeps
occurring in different texts with one address, and hardly occurs without it,
identifies its owner as well as the address does.  The measure is the share
of the address's information that the word carries; words above a threshold
are generalised like the address itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.texts import one_of_each, stored, whole_text

# Possessive forms of the patterns.  A match may start inside a run of its own
# characters only where the previous match ended, which is what scanning from
# left to right gives, without retrying every character of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"\p{L}{3,}+"

LEAST_DOCUMENTS = 3
INFORMATION_SHARE = 0.9

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _find(text: str, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` from left to right as spans in code points."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.expr(f"named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>))")

    def append(state: Column, step: Column) -> Column:
        first = state["at"] + F.length(step["0"])
        end = first + F.length(step["1"])
        span = F.struct(
            first.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            step["1"].alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    zipped = F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("0"), value.alias("1")))
    return F.aggregate(zipped, start, append, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    from_right = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(from_right, place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(span: Column) -> Column:
    value, digits = span["value"], _digits(span["value"])
    n_digits = F.length(digits)
    return (
        F.when(span["kind"] == "ip", value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"))
        .when(span["kind"] == "card", F.when(n_digits.between(14, 19), _passes_luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", n_digits.between(10, 15))
        .otherwise(True)
    )


def with_base_spans(documents: DataFrame, text: str = "text", name: str = "base_spans") -> DataFrame:
    """Add the valid pattern matches of ``text`` by start, then kind.  Null text has none."""
    has_digit = F.col(text).rlike("[0-9]")
    worth_reading = {
        "email": F.contains(F.col(text), F.lit("@")),
        "ip": has_digit,
        "card": has_digit,
        "phone": F.contains(F.col(text), F.lit("+")),
    }
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    found = [
        F.when(worth_reading[kind], _find(text, F.lit(pattern), kind)).otherwise(none)
        for kind, pattern in PATTERNS.items()
    ]
    return documents.withColumn(name, F.array_sort(F.filter(F.concat(*found), _is_valid)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, information_share: float = INFORMATION_SHARE
) -> DataFrame:
    """Terms of the corpus that reveal a protected value: ``term, entity, share``.

    ``documents`` has ``text``.  A term and a value go
    together in every text that holds both, wherever they stand in it.  Equal
    texts count once.
    """
    entities = F.array_distinct(
        F.transform(
            "base_spans",
            lambda span: F.concat(span["kind"], F.lit(":"), F.lower(F.regexp_replace(span["value"], r"[\x20()-]", ""))),
        )
    )
    texts = one_of_each(documents.select(F.xxhash64("text").alias("key"), "text"), "key")
    read = with_base_spans(texts).select("key", entities.alias("entities"), _terms(F.col("text")).alias("terms"))
    different = stored(read, "pii-documents")
    n_documents = float(max(2, different.count()))

    def frequent(name: str, values: str, count: str) -> DataFrame:
        counted = different.select(F.explode(values).alias(name)).groupBy(name).agg(F.count("*").alias(count))
        return counted.where(F.col(count) >= least_documents)

    mentions = different.where(F.size("entities") > 0)
    values = mentions.select("key", F.explode("entities").alias("entity")).join(frequent("entity", "entities", "n_entity"), "entity")
    values = stored(values, "pii-values")
    holders = mentions.join(values.select("key").distinct(), "key", "left_semi").select("key", F.explode("terms").alias("term"))
    terms = holders.join(frequent("term", "terms", "n_term"), "term")
    surprise = -F.log2(F.least(F.col("n_entity") / F.lit(n_documents), F.lit(0.5)))

    def share(together: str) -> Column:
        return 1 + F.log2(F.least(F.col(together) / F.col("n_term"), F.lit(1.0))) / surprise

    # A term in too many texts cannot reach the share even if it stands in all texts of the value.
    pairs = values.join(terms, "key").where(share("n_entity") >= information_share)
    together = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("together"))
    together = together.where(F.col("together") >= least_documents)
    return together.select("term", "entity", share("together").alias("share")).where(F.col("share") >= information_share)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (those and the revealing terms) to every document.

    ``text`` becomes empty where it was null.  A span has ``start``, ``end``
    (exclusive, in code points), ``kind`` and ``value``.
    """
    columns = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    texts = documents.select(*columns, whole_text().alias("text"))
    searched = with_base_spans(texts)
    revealing = stored(revealing_terms(texts).select("term").distinct(), "revealing-terms")
    text_key = F.xxhash64("text")
    holders = (
        searched.select(text_key.alias("_text_key"), F.explode(_terms(F.col("text"))).alias("term"))
        .join(revealing, "term")
        .groupBy("_text_key")
        .agg(F.array_sort(F.collect_set("term")).alias("_terms"))
    )
    joined = searched.withColumn("_key", text_key).join(
        stored(holders, "term-holders"), F.col("_key") == F.col("_text_key"), "left"
    )
    any_term = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("_terms").isNotNull(), _find("text", any_term, "term")).otherwise(
        F.expr(f"cast(array() as array<{SPAN}>)")
    )
    spans = F.array_sort(F.concat("base_spans", terms))
    return joined.withColumn("spans", spans).drop("_key", "_text_key", "_terms")


def without_spans(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span generalised to its kind, like ``[EMAIL]``; overlaps are one."""

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], gap, label)).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(
        F.aggregate(
            spans, start, replace, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
        )
    )
