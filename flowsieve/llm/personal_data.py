"""Detect personal data (PII) with regex rules, then find more by bootstrapping context patterns.

Strict rules match email addresses, IP addresses, card numbers and international phone numbers.
These matches are the seeds. The words around each seed or other candidate identifier form context
patterns, such as ``call me <number>``. Patterns and distinct identifiers make up a corpus-wide
bipartite graph, which Spark scores iteratively: a pattern's confidence is based on the fraction
of its identifiers known to be of one kind, and an identifier takes the confidence of its best
reliable pattern. Each iteration's results are evidence for the next (Agichtein and Gravano,
"Snowball", 2000).

Identifiers are stored and shuffled only as digests. Texts are never stored or shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from flowsieve.llm.frames import text_bytes
from flowsieve.llm.skew import lookup_join
from flowsieve.llm.texts import make_text_udf
from flowsieve.runtime import materialize, store


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    reversed_digits = _extract_digits(match)[::-1]
    luhn = sum(reversed_digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# The regex and validator for each seed kind. A match that fails at the start of a character run
# would fail anywhere in that run, so (*SKIP) keeps the search linear without changing the results.
_SEED_RULES = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
SEED_KINDS = tuple(_SEED_RULES)

_AT_SIGN_PATTERN = r"@|\[at\]|\(at\)"
_IDENTIFIER_HINT_PATTERN = regex.compile(rf"[0-9]|{_AT_SIGN_PATTERN}")
_GROUPED_NUMBER_PATTERN = r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,30}(?![\w@])"
_JOINED_WORDS_PATTERN = rf"\w++(?:(?:[.%+/-]|{_AT_SIGN_PATTERN})\w++)*+"
_TERM_PATTERN = regex.compile(f"{_GROUPED_NUMBER_PATTERN}|{_JOINED_WORDS_PATTERN}")
_SHAPE_PATTERNS = {
    "<address>": regex.compile(_AT_SIGN_PATTERN),
    "<code>": regex.compile(r"\p{L}"),
}
_CONTEXT_WORD_PATTERN = regex.compile(r"(?<!\S)\p{P}*+(\p{L}++)\p{P}*+(?!\S)")
_SHORTEST_IDENTIFIER, _CONTEXT_CHARACTERS = 6, 48

_MENTIONS_SCHEMA = ArrayType(
    StructType()
    .add("start", "integer")
    .add("end", "integer")
    .add("seed", "string")
    .add("instance", "string")
    .add("patterns", ArrayType(StringType()))
)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield seed spans with their kinds, then candidate identifiers that overlap no seed."""
    covered = bytearray(len(text))
    for kind, (pattern, is_valid) in _SEED_RULES.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield *match.span(), kind
    for match in _TERM_PATTERN.finditer(text):
        if len(match[0]) >= _SHORTEST_IDENTIFIER and _IDENTIFIER_HINT_PATTERN.search(
            match[0]
        ):
            if covered.find(1, *match.span()) < 0:
                yield *match.span(), None


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the span's shape placeholder and the nearest one or two context words."""
    value = text[start:end]
    shape = next(
        (name for name, pattern in _SHAPE_PATTERNS.items() if pattern.search(value)),
        "<number>",
    )
    before = _CONTEXT_WORD_PATTERN.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
    )
    after = _CONTEXT_WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    return [
        " ".join([*before[len(before) - n_before :], shape, *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _extract_mentions(texts: pa.Array) -> pa.Array:
    def extract_from_text(text: str) -> list[tuple]:
        spans = (
            _find_candidate_spans(text) if _IDENTIFIER_HINT_PATTERN.search(text) else ()
        )
        return [
            (
                start,
                end,
                kind,
                _md5_hex(text[start:end]),
                _extract_context_patterns(text, start, end),
            )
            for start, end, kind in spans
        ]

    mentions = [
        extract_from_text(text.decode(errors="replace")) for text in texts.to_pylist()
    ]
    return pa.array(mentions, to_arrow_type(_MENTIONS_SCHEMA))


def _md5_hex(value: str) -> str:
    return hashlib.md5(value.encode()).hexdigest()


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit, confidence threshold and smoothing for pattern bootstrapping.

    A pattern's confidence is the summed confidence of its identifiers of one kind, divided by the
    sum of its total identifier count and the smoothing term ``doubt``. A pattern therefore needs
    several distinct seeds, duplicate documents add no evidence, and confidence decays with each
    iteration.
    """

    max_turns: int = 3
    min_confidence: float = 0.75
    doubt: float = 2.0


@dataclass(frozen=True)
class PiiFindings:
    """Detection results: ``spans``, with one row per document, and the reliable ``patterns``."""

    spans: DataFrame
    patterns: DataFrame


def _select_most_confident_kind(predictions: DataFrame, key: str) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        predictions.groupBy(key).agg(best).select(key, "best.kind", "best.confidence")
    )


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return known identifiers and reliable patterns, each with ``kind`` and ``confidence``."""
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    known = seeds = materialize(
        _select_most_confident_kind(
            seeds.withColumn("confidence", F.lit(1.0)), "instance"
        )
    )
    n_known = known.count()
    # Sum as decimals so the result does not depend on row order.
    evidence = F.sum(F.col("confidence").cast("decimal(7, 6)")).alias("evidence")
    confidence = F.col("evidence") / (F.col("n_instances") + float(settings.doubt))
    for _ in range(max(1, settings.max_turns)):
        votes = lookup_join(edges, known, "instance", "pattern").groupBy(
            "pattern", "kind"
        )
        scored = (
            votes.agg(evidence)
            .join(instance_counts, "pattern")
            .withColumn("confidence", confidence)
        )
        reliable = scored.where(F.col("confidence") >= settings.min_confidence)
        patterns = materialize(_select_most_confident_kind(reliable, "pattern"))

        predictions = lookup_join(edges, patterns, "pattern", "instance").select(
            *seeds.columns
        )
        known = materialize(
            _select_most_confident_kind(seeds.union(predictions), "instance")
        )
        n_previous, n_known = n_known, known.count()
        if n_known == n_previous:
            break
    return known, patterns


def _build_span_struct(
    kind: Column, mention: Column, confidence: Column, learned: bool
) -> Column:
    return F.struct(
        mention["start"].alias("start"),
        mention["end"].alias("end"),
        kind.alias("kind"),
        confidence.alias("confidence"),
        F.lit(learned).alias("learned"),
    )


def detect_pii(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    custom_seeds: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> PiiFindings:
    """Detect PII and return each row's id with its ``spans``, sorted by position.

    A span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, ``confidence`` and
    ``learned``. Seed spans are the leftmost matches of each kind that pass validation; those of
    different kinds may overlap. Learned spans never overlap another span. ``custom_seeds`` can
    supply known identifiers as ``kind`` and ``value`` columns, from which new kinds are learned.

    Texts are scanned in full, in linear time. Null and empty texts have no spans. Duplicate rows
    and rows with null ids each get their own result. Other columns are ignored, and empty input
    gives empty output.
    """
    mentions_udf = make_text_udf(docs.sparkSession, _extract_mentions, _MENTIONS_SCHEMA)
    scanned = docs.select(
        F.col(key).alias("id"), mentions_udf(text_bytes(text)).alias("mentions")
    )
    scanned = store(scanned.withColumn("serial", F.monotonically_increasing_id()))
    mentions = scanned.select("serial", F.inline("mentions"))

    edges = store(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.select("instance", F.col("seed").alias("kind")).dropna()
    if custom_seeds is not None:
        seeds = seeds.union(custom_seeds.select(F.md5("value"), "kind").dropna())
    known, patterns = _propagate_confidence(edges, seeds, settings)

    candidates = mentions.where(F.col("seed").isNull())
    learned_span = _build_span_struct(
        F.col("kind"), F.struct("start", "end"), F.col("confidence"), learned=True
    )
    learned = lookup_join(candidates, known, "instance", "serial").groupBy("serial")
    seed_spans = F.transform(
        F.filter("mentions", lambda mention: mention["seed"].isNotNull()),
        lambda mention: _build_span_struct(
            mention["seed"], mention, F.lit(1.0), learned=False
        ),
    )
    spans = F.sort_array(F.concat(seed_spans, F.coalesce("learned", F.array())))
    joined = scanned.join(
        learned.agg(F.collect_list(learned_span).alias("learned")), "serial", "left"
    )
    return PiiFindings(
        joined.select(F.col("id").alias(key), spans.alias("spans")), patterns
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``<email>``."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.concat(
            acc["masked"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            masked.alias("masked"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["masked"], F.substr(text, acc["end"] + 1))

    initial = F.struct(F.lit("").alias("masked"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, mask_span, append_remainder)
