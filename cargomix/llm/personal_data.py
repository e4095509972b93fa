"""Detect personal data (PII): four built-in kinds, plus identifiers discovered by bootstrapping.

Email addresses, IP addresses, card numbers and phone numbers are matched by format and also serve
as seeds. A mention's patterns are its context words and its shape, so the corpus forms a bipartite
graph of patterns and the instances they match. A pattern's confidence is derived from the trust
scores of its distinct instances, and reliable patterns propagate it to their other instances
(Pantel and Pennacchiotti, 2006). For example, "call me at" is learned from international numbers
and then matches local ones, whose shape in turn matches them in other contexts.

Only built-in Spark functions are used. Instances are stored only as hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from cargomix.llm.expressions import let, text_digest, text_or_empty
from cargomix.llm.spans import (
    TextSlicer,
    running_max_end,
    find_matches,
    replace_spans,
    with_text_slicer,
)
from cargomix.operators.lookups import join_lookup, unique_column_name
from cargomix.workspace import materialize, materialize_with_metrics

DISCOVERED_KIND = "identifier"
CONTEXT_CHARACTERS = 48
MIN_IDENTIFIER_LENGTH = 6


@dataclass(frozen=True)
class _PiiRecognizer:
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(13, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_RECOGNIZERS = {
    "email": _PiiRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _PiiRecognizer(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": _PiiRecognizer(r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": _PiiRecognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Join short digit groups across a space or parenthesis, but not long or dotted numbers.
_DIGIT_GROUP_SEPARATOR = (
    r"(?<=[0-9])(?<![0-9]{6})(?<!\.[0-9]{1,3})"
    r"\)? ?(?:\((?=[0-9]++\) ?[0-9]))?"
    r"(?=[0-9]{1,8}+(?!\.?[0-9]))"
)
# Candidate identifiers: alphanumerics with optional inner punctuation, containing a digit or "@".
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._/@+-])(?=\(?[\p{L}._/+-]*+[0-9@])(?:[@+]|\((?=[0-9]++\)))?"
    r"[\p{L}\p{N}]++(?:(?:[._/@+-]|" + _DIGIT_GROUP_SEPARATOR + r")[\p{L}\p{N}]++)*+"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for discovering identifiers by bootstrapping.

    A pattern's confidence is ``sum(trust) / (instance count + doubt)``, where ``doubt`` is a
    smoothing term. Seeds have trust 1, and a discovered instance takes the confidence of its best
    pattern. Trust therefore decays with each hop from the seeds, which limits semantic drift.
    ``more_seeds`` is a DataFrame whose ``value`` column lists identifiers known to be private,
    such as a sample of customer numbers.
    """

    min_confidence: float = 0.7
    doubt: float = 1.0
    max_rounds: int = 4
    more_seeds: DataFrame | None = None


@dataclass(frozen=True)
class DiscoveryResult:
    """Reliable ``patterns`` with their confidence, and discovered ``spans`` keyed by text digest."""

    patterns: DataFrame
    spans: DataFrame


def find_personal_data(
    docs: DataFrame,
    output_col: str = "spans",
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add ``output_col`` with the PII spans (``kind``, ``start``, ``end``) of each ``text``.

    Spans are ordered by kind (``PII_RECOGNIZERS`` order, then ``DISCOVERED_KIND``) and then by
    start. Built-in kinds may overlap each other; discovered spans never overlap any span. Spans
    depend only on ``text``. Null or empty texts have none, and long texts are not truncated.
    Duplicate texts do not increase confidence. All rows and other columns are preserved, and empty
    input returns no rows.
    """
    digest_col = unique_column_name(docs, "digest")
    discovered_col = unique_column_name(docs, "discovered")
    discovered_spans = discover_identifiers(docs, settings).spans.toDF(
        digest_col, discovered_col
    )
    joined = join_lookup(
        docs.withColumn(digest_col, text_digest()),
        discovered_spans,
        [digest_col],
        "left",
    )
    spans = concat(
        find_known_pii_spans(text_or_empty()), coalesce(discovered_col, array())
    )
    return joined.withColumn(output_col, spans).drop(digest_col, discovered_col)


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Null texts stay null."""
    spans_col = unique_column_name(docs, "spans")
    redacted = replace_spans(
        col("text"),
        col(spans_col),
        lambda span: format_string("[%s]", upper(span.kind)),
    )
    return (
        find_personal_data(docs, spans_col, settings)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def find_known_pii_spans(text: Column) -> Column:
    """Return the spans matched by the built-in recognizers.

    A match that fails validation is dropped without retrying a shorter match.
    """

    def find_valid_spans(kind: str, recognizer: _PiiRecognizer) -> Column:
        valid_matches = F.filter(
            find_matches(text, recognizer.pattern),
            lambda match: recognizer.is_valid(match.value),
        )
        return transform(
            valid_matches, lambda match: _make_span(kind, match.start, match.end)
        )

    spans = concat(
        *(
            find_valid_spans(kind, recognizer)
            for kind, recognizer in PII_RECOGNIZERS.items()
        )
    )
    return when(_may_contain_identifiers(text), spans).otherwise(array())


def discover_identifiers(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DiscoveryResult:
    """Alternate between scoring patterns and instances until a round finds no new instances."""
    texts = docs.select("text").filter(_may_contain_identifiers(col("text")))
    hashed_texts = texts.select("text", text_digest().alias("digest"))
    mentions = materialize(
        hashed_texts.select("digest", inline(_extract_mentions(col("text")))),
        "mentions",
    )
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    edges = materialize(edges, "pattern-graph")
    seeds = mentions.filter("is_seed").select("instance")
    if settings.more_seeds is not None:
        seeds = seeds.union(
            settings.more_seeds.select(xxhash64(col("value").cast("string")))
        )
    seeds = seeds.distinct().withColumn("trust", lit(1.0))
    seeds, metrics = materialize_with_metrics(seeds, "seeds", trusted=count("*"))

    trusted_instances = seeds
    for _ in range(max(settings.max_rounds, 1)):
        patterns = materialize(
            _select_reliable_patterns(edges, trusted_instances, settings), "patterns"
        )
        propagated_scores = join_lookup(edges, patterns, ["pattern"]).select(
            "instance", "confidence"
        )
        max_scores = (
            seeds.union(propagated_scores)
            .groupBy("instance")
            .agg(F.max("trust").alias("trust"))
        )
        previous_metrics = metrics
        trusted_instances, metrics = materialize_with_metrics(
            max_scores, "trusted", trusted=count("*")
        )
        if metrics == previous_metrics:
            break

    spans = sort_array(
        collect_set(_make_span(DISCOVERED_KIND, col("start"), col("end")))
    )
    discovered = join_lookup(
        mentions.filter("not is_seed"), trusted_instances, ["instance"], "left_semi"
    )
    return DiscoveryResult(
        patterns, discovered.groupBy("digest").agg(spans.alias("spans"))
    )


def _select_reliable_patterns(
    edges: DataFrame, trusted_instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    # Decimal sums are order-independent, so pattern selection does not depend on partitioning.
    total_trust = F.sum(col("trust").cast("decimal(8, 6)")).cast("double")
    confidence = (total_trust / (count("*") + settings.doubt)).alias("confidence")
    scored = (
        edges.join(trusted_instances, "instance", "left")
        .groupBy("pattern")
        .agg(confidence)
    )
    return scored.filter(col("confidence") >= settings.min_confidence)


def _may_contain_identifiers(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _make_span(kind: str, start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), lit(kind).alias("kind"))


def _extract_mentions(text: Column) -> Column:
    """Extract seeds and candidates that overlap no seed, with their instance hash and patterns."""
    candidate_matches = F.filter(
        find_matches(text, _CANDIDATE_PATTERN),
        lambda match: match.end - match.start >= MIN_IDENTIFIER_LENGTH,
    )
    candidates = transform(
        candidate_matches,
        lambda match: _make_span(DISCOVERED_KIND, match.start, match.end),
    )

    def drop_overlapping_candidates(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            next_start = coalesce(get(spans, i + 1).start, span.end)
            is_disjoint = (max_ends[i] <= span.start) & (span.end <= next_start)
            return (span.kind != DISCOVERED_KIND) | is_disjoint

        return F.filter(spans, should_keep)

    def build_mention(span: Column, slicer: TextSlicer) -> Column:
        value = slicer(span.start, span.end)
        right_context = slicer(span.end, span.end + CONTEXT_CHARACTERS)
        left_context = slicer(
            greatest(span.start - CONTEXT_CHARACTERS, lit(0)), span.start
        )
        return struct(
            span.start.alias("start"),
            span.end.alias("end"),
            (span.kind != DISCOVERED_KIND).alias("is_seed"),
            xxhash64(value).alias("instance"),
            _extract_context_patterns(left_context, value, right_context).alias(
                "patterns"
            ),
        )

    mention_spans = let(
        sort_array(concat(find_known_pii_spans(text), candidates)),
        lambda spans: let(
            running_max_end(spans),
            lambda max_ends: drop_overlapping_candidates(spans, max_ends),
        ),
    )
    return with_text_slicer(
        text,
        lambda slicer: transform(
            mention_spans, lambda span: build_mention(span, slicer)
        ),
    )


def _extract_context_patterns(
    left_context: Column, value: Column, right_context: Column
) -> Column:
    """Return a mention's patterns: previous word, previous two words, adjacent words and shape."""

    def extract_words(context: Column, pattern: str) -> Column:
        return regexp_substr(regexp_replace(lower(context), r"\s+", " "), lit(pattern))

    word = r"\p{L}++"
    sep = r"[^\p{L}\p{N}]"
    placeholder = lit("_")
    previous_word = extract_words(left_context, f"{word}{sep}*+$")
    # The shape keeps its leading letters, which often identify the issuer of a key or account.
    shape = regexp_replace(
        regexp_replace(value, r"(?<=...)[\p{L}\p{N}]", "x"), "[0-9]", "9"
    )
    patterns = array(
        concat(previous_word, placeholder),
        concat(
            extract_words(left_context, f"{word}{sep}++{word}{sep}*+$"), placeholder
        ),
        concat(
            previous_word, placeholder, extract_words(right_context, f"^{sep}*+{word}")
        ),
        format_string("<%s>", shape),
    )
    return array_compact(patterns)
