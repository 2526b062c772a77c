"""PII detection using fixed rules and context patterns learnt from the corpus, implemented entirely in Spark SQL.

The rules match well-formed emails, IP addresses, card numbers and phone numbers. Their matches seed a bootstrap
(Agichtein and Gravano, "Snowball", 2000): the words around known entities become patterns, a pattern that mostly
matches one kind is trusted, and its other matches are labelled with that kind and seed the next round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playloom.functions.columns import bind_once, record
from playloom.llm.corpus import (
    repartition_if_small,
    text_or_empty,
    row_struct,
    unpack_with_text,
)
from playloom.operators.joins import lookup
from playloom.operators.staging import (
    Staged,
    StageFn,
    checkpoint,
    with_pushdown_barrier,
    stage,
    workspace,
)

_OCTET_PATTERN = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return bind_once(
            digit.cast("int") * (1 + index % 2),
            lambda value: when(value > 9, value - 9).otherwise(value),
        )

    terms = transform(regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


@dataclass(frozen=True)
class PiiRule:
    """A rule that selects the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``needs`` is a prefilter regex: texts that don't match it are skipped.
    """

    kind: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds don't affect the matches. They keep matching time linear and stack depth
# constant on long runs.
PII_RULES = (
    PiiRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRule(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.rlike(_OCTET_PATTERN)
        ),
    ),
    PiiRule(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(_extract_digits(value)),
    ),
    PiiRule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)

# Candidate identifiers: alphanumeric runs joined by punctuation or written as digit groups, containing a digit, @ or _.
_IDENTIFIER_HINT_PATTERN = "[0-9@_]"
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}_.%+@/-])(?=[\p{L}.%+/-]*+[0-9@_])"
    r"[+@]?[\p{L}\p{N}]++(?:(?:[_.%+@/-]++|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[\p{L}\p{N}]++)*+"
)
_CONTEXT_CHARS = 60
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, confidence: double>>"
)


@dataclass(frozen=True)
class Bootstrap:
    # By default, iterate until a round finds no new entities.
    max_rounds: int | None = None
    min_identifier_chars: int = 6
    # A pattern's score for a kind is the summed confidence of its instances of that kind, divided by its total instance
    # count plus the smoothing term ``doubt``. A trusted pattern needs a score of at least ``min_score`` and at least
    # ``min_support`` distinct supporting instances.
    doubt: float = 2.0
    min_score: float = 0.6
    min_support: int = 5
    # Seeds for kinds with no fixed format: pairs of a kind and a regex for the preceding words.
    cues: tuple[tuple[str, str], ...] = (
        (
            "secret",
            r"""^(token|secret|password|passwd|api.?key|access.?key)["']? ?[=:] ?["']?$""",
        ),
    )


@dataclass(frozen=True)
class PiiResult:
    # ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``, ``by_rule``, ``confidence``), sorted by start.
    documents: DataFrame
    # Each labelled ``instance`` with its ``kind``, ``confidence`` and the ``round`` that found it (0 for seeds).
    entities: DataFrame
    # Each trusted ``pattern`` with its ``kind`` and ``score``.
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    known_entities: DataFrame | None = None,
    bootstrap: Bootstrap = Bootstrap(),
) -> PiiResult:
    """Return the PII spans in each row, along with the entities and patterns learnt by the bootstrap.

    Span offsets are in code points, with exclusive ends. ``known_entities`` may supply extra seeds of any kind, as
    ``instance`` and ``kind`` columns. Rule-based spans are always kept, even where two kinds overlap; ties on start
    follow the order of ``PII_RULES``. The bootstrap adds every entity mention that overlaps no rule-based span. The
    texts are scanned once and (pattern, instance) pairs are deduplicated, so duplicate documents neither inflate
    scores nor cause task skew.

    Null or empty text has no spans. Rows with null or duplicate ids each get their own spans. If two kinds tie for an
    instance, the name that sorts last is used. Long texts are not truncated. Extra columns are ignored, and empty
    input produces no rows.
    """
    with workspace(docs.sparkSession, "personal-data") as store:
        scanned = store(_scan_documents(repartition_if_small(docs), bootstrap)).frame
        mentions = store(scanned.select("row_id", inline("mentions")))
        edges = store(
            mentions.frame.select(
                "instance", explode("patterns").alias("pattern")
            ).distinct()
        )
        entities, patterns = _propagate_labels(
            _select_seeds(mentions.frame, known_entities, bootstrap),
            edges,
            bootstrap,
            store,
        )

        span = struct("start", lit(len(PII_RULES)), "end", "kind", "confidence")
        entity_mentions = lookup(
            mentions.frame.filter("free").drop("patterns"),
            entities,
            "instance",
            keys_from=mentions,
        )
        bootstrap_spans = entity_mentions.groupBy("row_id").agg(
            collect_list(span).cast(_SPANS_SCHEMA).alias("added")
        )
        spans = transform(
            sort_array(concat("by_rule", coalesce("added", array()))),
            lambda s: record(
                kind=s.kind,
                start=s.start,
                end=s.end,
                by_rule=s.rank < len(PII_RULES),
                confidence=s.confidence,
            ),
        )
        documents = lookup(
            scanned.drop("mentions"), bootstrap_spans, "row_id", "left", skewed=False
        )
        return PiiResult(
            checkpoint(documents.select("doc_id", spans.alias("spans"))),
            entities.frame,
            patterns,
        )


def mask_pii(
    docs: DataFrame,
    known_entities: DataFrame | None = None,
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a ``<kind>`` placeholder, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. The join key for the spans is the text hash, so rows
    with null or duplicate ids are masked like any others. Text without spans, including null text, is unchanged.
    """
    text_hash = md5(text_or_empty()).alias("doc_id")
    detections = detect_pii(
        docs.select(text_hash, "text"), known_entities, bootstrap
    ).documents
    spans = detections.filter(size("spans") > 0).dropDuplicates(["doc_id"])
    joined = lookup(
        docs.select(text_hash, row_struct(docs)),
        spans,
        "doc_id",
        "left",
        keys_from=detections,
        wide=True,
    )
    masked = when(col("spans").isNotNull(), _mask_spans(col("row.text"), col("spans")))
    return unpack_with_text(
        joined.select("row", with_pushdown_barrier(masked=masked)), col("masked")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``<kind>`` placeholders.

    The text is split into code points once, because ``substring`` would rescan it from the start for every span.
    """

    def build_masked_text(parts: Column) -> Column:
        def get_gap(index: Column, end: Column) -> Column:
            start = coalesce(get(parts.reach, index - 1), lit(0))
            return when(
                start <= end,
                array_join(F.slice(parts.chars, start + 1, end - start), ""),
            )

        segments = transform(
            spans,
            lambda span, i: concat(
                get_gap(i, span.start), lit("<"), span.kind, lit(">")
            ),
        )
        return concat(array_join(segments, ""), get_gap(size(spans), size(parts.chars)))

    return bind_once(
        record(
            chars=split(make_valid_utf8(text), ""),
            reach=_prefix_scan(spans.end, greatest),
        ),
        build_masked_text,
    )


def _scan_documents(docs: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    """Extract each row's rule-based spans (``by_rule``) and candidate identifiers (``mentions``).

    A mention is marked ``free`` if it overlaps no rule-based span.
    """
    text = text_or_empty()

    def find_rule_spans(rank: int, rule: PiiRule) -> Column:
        valid_matches = F.filter(
            _find_matches(text, rule.needs, rule.pattern),
            lambda match: rule.valid(match.value),
        )
        return transform(
            valid_matches,
            lambda m: struct(m.start, lit(rank), m.end, lit(rule.kind), lit(1.0)),
        )

    def to_mention(match: Column, no_overlap: Column) -> Column:
        before = _context_words(match.before, r"\p{L}+\P{L}*")
        after = _context_words(match.after, r"\P{L}*\p{L}+")
        return bind_once(
            record(before=reverse(before), after=after),
            lambda context: _build_mention(match, context, no_overlap),
        )

    rule_spans = concat(
        *(
            find_rule_spans(rank, rule).cast(_SPANS_SCHEMA)
            for rank, rule in enumerate(PII_RULES)
        )
    )
    identifiers = F.filter(
        _find_matches(text, _IDENTIFIER_HINT_PATTERN, _IDENTIFIER_PATTERN),
        lambda m: length(m.value) >= bootstrap.min_identifier_chars,
    )
    matches = when(
        text.rlike(_IDENTIFIER_HINT_PATTERN),
        record(by_rule=rule_spans, identifiers=identifiers),
    )
    mentions = zip_with(
        "found.identifiers",
        _has_no_overlap(col("found.identifiers"), col("found.by_rule")),
        to_mention,
    )
    return docs.select("doc_id", with_pushdown_barrier(found=matches)).select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        coalesce("found.by_rule", array()).alias("by_rule"),
        mentions.alias("mentions"),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers with a Hillis-Steele scan, in ``O(n log n)``."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def get_exponents(numbers: Column) -> Column:
        return sequence(lit(0), floor(log2(size(numbers) + 1)).cast("int"))

    return bind_once(
        values.cast("array<int>"),
        lambda numbers: aggregate(get_exponents(numbers), numbers, scan_step),
    )


def _find_matches(text: Column, prefilter: str, pattern: str) -> Column:
    """Return each match's ``value``, ``start``, ``end`` and context ``before`` and ``after``, up to adjacent matches."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = _prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: record(
                value=values[i],
                start=end - length(values[i]),
                end=end,
                before=F.right(gaps[i], lit(_CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], lit(_CONTEXT_CHARS)),
            ),
        )

    parts = record(
        values=regexp_extract_all(text, lit(pattern), 0), gaps=split(text, pattern)
    )
    return when(text.rlike(prefilter), bind_once(parts, locate_matches)).otherwise(
        array()
    )


def _has_no_overlap(matches: Column, spans: Column) -> Column:
    """Flag each match that overlaps no span, in a single sweep-line pass. The matches must be disjoint.

    A match has no overlap if every span that starts before its end also ends at or before its start.
    """
    events = concat(
        transform(
            matches, lambda match: record(at=match.end, reach=lit(0), start=match.start)
        ),
        transform(
            spans,
            lambda span: record(
                at=span.start, reach=span.end, start=lit(None).cast("int")
            ),
        ),
    )
    return bind_once(
        sort_array(events),
        lambda sorted_events: array_compact(
            zip_with(
                sorted_events.start,
                _prefix_scan(sorted_events.reach, greatest),
                lambda start, max_end: max_end <= start,
            )
        ),
    )


def _context_words(context: Column, word_pattern: str) -> Column:
    """Split a context into lowercase words with their adjacent punctuation, replacing each run of digits with 0."""
    normalised = regexp_replace(
        regexp_replace(lower(context), r"\s+", " "), "[0-9]+", "0"
    )
    return regexp_extract_all(normalised, lit(word_pattern), 0)


def _build_mention(match: Column, context: Column, no_overlap: Column) -> Column:
    """Build a mention with its context patterns: one word before, two before, one on each side, and two after."""
    (left, far_left), (right, far_right) = (
        (get(side, 0), get(side, 1)) for side in (context.before, context.after)
    )
    prefixes = [left, concat(far_left, left)]
    slot = lit("{}")
    templates = [
        (left, slot),
        (far_left, left, slot),
        (left, slot, right),
        (slot, right, far_right),
    ]
    return record(
        instance=match.value,
        start=match.start,
        end=match.end,
        free=no_overlap,
        leads=array_compact(array(*prefixes)),
        patterns=array_compact(array(*(concat(*parts) for parts in templates))),
    )


def _select_seeds(
    mentions: DataFrame, known_entities: DataFrame | None, bootstrap: Bootstrap
) -> DataFrame:
    """Select seed instances from full rule matches, known entities and cue matches, in that order of priority."""
    instance = col("instance")

    def label_by_cue(kind: str, cue: str) -> Column:
        return when(exists("leads", lambda prefix: prefix.rlike(cue)), kind)

    rule_kind = coalesce(
        *(
            when(instance.rlike(f"^{r.pattern}$") & r.valid(instance), r.kind)
            for r in PII_RULES
        )
    )
    cue_kind = coalesce(
        lit(None).cast("string"), *(label_by_cue(*cue) for cue in bootstrap.cues)
    )
    ranked_kinds = array(
        record(rank=lit(2), kind=rule_kind), record(rank=lit(0), kind=cue_kind)
    )
    candidates = mentions.select(instance, inline(ranked_kinds))
    if known_entities is not None:
        candidates = candidates.union(known_entities.select(instance, lit(1), "kind"))
    seeds = (
        candidates.dropna()
        .groupBy(instance)
        .agg(F.max(struct("rank", "kind"))["kind"].alias("kind"))
    )
    return seeds.withColumns({"confidence": lit(1.0), "round": lit(0)})


def _propagate_labels(
    seeds: DataFrame, edges: Staged, bootstrap: Bootstrap, store: StageFn
) -> tuple[Staged, DataFrame]:
    """Score patterns by their instances and instances by their best pattern, until convergence or ``max_rounds``.

    An entity keeps the kind and confidence it was first assigned. Confidence decays with each hop from the seeds,
    which limits semantic drift.
    """
    entities, round_number = stage(seeds), 0
    while True:
        # Sum as decimals so the result is exact regardless of order.
        confidence_sum = (
            F.sum(col("confidence").cast("decimal(7, 6)"))
            .cast("double")
            .alias("backing")
        )
        instance_count = F.sum("support").over(Window.partitionBy("pattern"))
        trusted_patterns = stage(
            lookup(edges, entities, "instance", "left")
            .groupBy("pattern", "kind")
            .agg(count("*").alias("support"), confidence_sum)
            .withColumn("score", col("backing") / (instance_count + bootstrap.doubt))
            .filter(
                (col("support") >= bootstrap.min_support)
                & (col("score") >= bootstrap.min_score)
            )
            .select("pattern", "kind", "score")
        )
        if round_number == bootstrap.max_rounds:
            return entities, trusted_patterns.frame
        round_number += 1
        best_label = F.max(struct("score", "kind")).alias("best")
        candidates = (
            lookup(edges, trusted_patterns, "pattern")
            .groupBy("instance")
            .agg(best_label)
        )
        new_candidates = lookup(
            candidates, entities, "instance", "left_anti", skewed=False
        )
        new_entities = store(
            new_candidates.select(
                "instance", "best.kind", "best.score", lit(round_number).alias("round")
            )
        )
        if not new_entities.rows:
            return entities, trusted_patterns.frame
        entities = stage(entities.frame.union(new_entities.frame))
