"""Secret detection and redaction using only built-in Spark expressions.

Three regexes match assignments to credential-like names, access key IDs and long hex strings. Other secrets are
detected by their randomness: every long token is scored by the log-likelihood ratio of two character-level Markov
chains, one trained on random strings and one on ordinary identifiers. Scanning is a row-wise map.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_prepend,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    instr,
    isnotnull,
    left,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from fleetvitals.llm.sampling import bounded_sample
from fleetvitals.runtime import with_columns_evaluated_once

RANDOM_KIND = "random"
# kind -> (regex, capture group of the secret, minimum secret length). The group must end where the match ends.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Interpolation weight of the character-class transition probability, which smooths unseen bigrams.
_CLASS_SMOOTHING_WEIGHT = 0.3

# Common words in source code identifiers, paths and URLs.
_CODE_WORDS = """
abstract account action adapter address application array async attribute authentication background base block buffer
build button cache callback change check class client column command component configuration connection content context
controller copy count create current customer data database default delete description directory display document
download element empty engine entity environment error event example exception execute export factory field file filter
format framework function get global group handler header helper http image implementation index input instance
interface internal item java json key language layout length library list load local manager maximum message method
model module name network number object option output package page parameter path policy process product project
property provider public query queue read record reference repository request resource response result schema search
security server service session settings size source standard state status storage stream string support system table
template test thread timeout type update user utility validation value version view window with worker wrapper write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Stores ``log(P_random(b | a) / P_ordinary(b | a))`` for every token character bigram, in row-major order."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token; positive means more likely random than ordinary. Out-of-alphabet transitions contribute 0."""
        # Use a single constant-folded string literal, since thousands of separate literals would slow query planning.
        lookup_table = split(
            lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transition_ids(token),
            lit(0.0),
            lambda acc, transition_id: acc + get(lookup_table, transition_id),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``samples`` (``sample`` text, ``is_random``), ignoring rows that contain a null."""
    transitions_df = samples.select(
        "is_random", explode(_transition_ids(col("sample"))).alias("step")
    )
    # Safe to collect: there are at most three rows per character bigram.
    counts = transitions_df.groupBy("is_random", "step").count().collect()
    random_probs, ordinary_probs = (
        _estimate_transition_probabilities(
            {
                transition_id: n
                for label, transition_id, n in counts
                if label is target_label
            }
        )
        for target_label in (True, False)
    )
    return RandomnessModel(
        tuple(math.log(p / q) for p, q in zip(random_probs, ordinary_probs))
    )


def bootstrap_samples(
    docs: DataFrame, sample_docs: int = 500, names_per_doc: int = 40
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus: random keys and ordinary identifiers.

    Identifiers are built from common source code words and from the words of at most ``sample_docs`` documents, so
    that the corpus's own languages are not classified as random. Keys are hashes in common encodings.
    """
    spark = docs.sparkSession
    words = regexp_extract_all(
        "text", lit(r"(?<![\w+/])[A-Za-z][a-z]{1,23}(?![\w+/])"), 0
    )
    sample_df = bounded_sample(
        docs.select("doc_id", "text"), sample_docs, col("doc_id")
    )
    words_df = with_columns_evaluated_once(sample_df, words=words).filter(
        size("words") > 0
    )
    first_seed = F.hash("doc_id").cast("bigint") * names_per_doc
    seeds = sequence(first_seed, first_seed + names_per_doc - 1)
    corpus_identifiers_df = words_df.select(
        explode(transform(seeds, lambda seed: _generate_identifier(col("words"), seed)))
    )
    seeds_df = spark.range(sample_docs * names_per_doc)
    code_identifiers_df = seeds_df.select(
        _generate_identifier(split(lit(" ".join(_CODE_WORDS)), " "), col("id"))
    )
    ordinary_df = (
        corpus_identifiers_df.union(code_identifiers_df)
        .toDF("sample")
        .withColumn("is_random", lit(False))
    )
    return ordinary_df.union(
        seeds_df.select(_generate_random_key(col("id")), lit(True))
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    min_length: int = 16,
    min_log_ratio: float = 8.0,
    min_log_ratio_per_character: float = 0.4,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans over the full text, sorted by start, then kind.

    Offsets are zero-based code point positions with an exclusive end. Each regex in `SECRET_PATTERNS` is matched left
    to right without overlaps. A token of at least ``min_length`` characters adds a `RANDOM_KIND` span if it meets both
    thresholds, unless a regex already matched that exact span. Null and empty texts have no spans. All rows are
    preserved, including duplicates, and empty input gives empty output. An existing ``secrets`` column is overwritten.

    For assignments, the span covers only the value to redact; with ``whole_matches`` it starts at the variable name.
    """
    content = coalesce(text_col, lit(""))

    def is_random_token(token: Column) -> Column:
        threshold = greatest(
            lit(min_log_ratio), F.length(token) * min_log_ratio_per_character
        )
        return model.log_likelihood_ratio(token) >= threshold

    def make_length_filter(min_chars: int) -> Callable[[Column], Column]:
        return lambda secret: F.length(secret) >= min_chars

    def add_rank(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda span: _named_struct(start=span.start, rank=lit(rank), end=span.end),
        )

    def combine_with_random_spans(regex_spans: Column) -> Column:
        random_spans = _find_match_spans(
            content,
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}={{0,2}}",
            0,
            is_random_token,
        )
        spans_by_kind = [
            *(regex_spans[rank] for rank in range(len(SECRET_PATTERNS))),
            _exclude_spans(random_spans, flatten(regex_spans)),
        ]
        return sort_array(
            concat(*(add_rank(spans, rank) for rank, spans in enumerate(spans_by_kind)))
        )

    spans_by_pattern = array(
        *(
            _find_match_spans(
                content, pattern, group, make_length_filter(min_chars), whole_matches
            )
            for pattern, group, min_chars in SECRET_PATTERNS.values()
        )
    )
    kind_names = lit([*SECRET_PATTERNS, RANDOM_KIND])
    sorted_spans = _let(spans_by_pattern, combine_with_random_spans)
    spans = transform(
        sorted_spans,
        lambda span: _named_struct(
            kind=kind_names[span.rank], start=span.start, end=span.end
        ),
    )
    return with_columns_evaluated_once(docs.drop("secrets"), secrets=spans)


def redact_spans(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace each run of overlapping spans with one ``marker``. Text without spans, including null, is unchanged."""
    # UTF-32 is fixed-width (four bytes per code point), so slicing does not need to scan the preceding text.
    utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
    running_max_ends = array_prepend(
        _prefix_scan(transform(secrets, lambda span: span.end), greatest), 0
    )

    def build_redacted_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one byte-order mark, so prepend one to preserve any BOM in the text itself.
            bytes_with_bom = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(context.wide, 4 * start + 1, 4 * (end - start)),
            )
            return decode(bytes_with_bom, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = context.reach[index]
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), lit(marker)),
            )

        suffix = slice_text(element_at(context.reach, -1), F.length(context.wide))
        return concat(array_join(transform(secrets, build_segment), ""), suffix)

    return when(
        size(secrets) > 0,
        _let(
            _named_struct(wide=utf32_bytes, reach=running_max_ends), build_redacted_text
        ),
    ).otherwise(text)


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the spans of capture groups that satisfy ``predicate``, or of their full matches if ``whole_matches``.

    Each end offset is the cumulative length of all gaps and matches up to and including that match.
    """

    def compute_spans(lengths: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern)
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            operator.add,
        )
        widths = lengths
        if whole_matches:
            widths = zip_with(
                lengths,
                matches,
                lambda length, match: when(length.isNotNull(), F.length(match)),
            )
        spans = zip_with(
            widths, ends, lambda width, end: _named_struct(start=end - width, end=end)
        )
        return when(
            exists(lengths, isnotnull),
            F.filter(spans, lambda span: span.start.isNotNull()),
        )

    candidates = regexp_extract_all(text, lit(pattern), group)
    accepted_lengths = transform(
        candidates, lambda candidate: when(predicate(candidate), F.length(candidate))
    )
    return coalesce(_let(accepted_lengths, compute_spans), array())


def _exclude_spans(spans: Column, excluded_spans: Column) -> Column:
    """Remove ``excluded_spans``. Spans are packed into bigints so Spark uses a hash set, not pairwise comparison."""
    packed = (
        transform(span_array, lambda span: span.start.cast("bigint") * 2**32 + span.end)
        for span_array in (spans, excluded_spans)
    )
    return transform(
        array_except(*packed),
        lambda n: _named_struct(
            start=shiftright(n, 32).cast("int"), end=(n % 2**32).cast("int")
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative values by stride doubling, since appending one by one is quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        combined = transform(
            totals, lambda total, i: combine(total, zeroifnull(get(totals, i - stride)))
        )
        return when(stride < size(totals), combined).otherwise(totals)

    return aggregate(
        lit([2**power for power in range(31)]), values.cast("array<int>"), scan_step
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used repeatedly or inside nested lambdas."""
    return transform(array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _transition_ids(token: Column) -> Column:
    """Return the transition ID of each bigram whose characters are both in the alphabet."""
    char_codes = transform(
        split(token, ""), lambda char: nullif(instr(lit(_ALPHABET), char), lit(0)) - 1
    )
    transition_ids = _let(
        char_codes,
        lambda codes: transform(
            codes, lambda code, i: get(codes, i - 1) * len(_ALPHABET) + code
        ),
    )
    return F.filter(transition_ids, isnotnull)


def _estimate_transition_probabilities(counts: dict[int, int]) -> list[float]:
    """Estimate smoothed transition probabilities, in row-major order, from counts of `_transition_ids`."""
    char_classes = [members for members in _CHAR_CLASSES for _ in members]
    bigrams = [
        divmod(transition_id, len(_ALPHABET))
        for transition_id in range(len(_ALPHABET) ** 2)
    ]
    char_counts = Counter()
    class_counts = Counter()
    class_bigram_counts = Counter()
    for transition_id, count in counts.items():
        a, b = bigrams[transition_id]
        char_counts[a] += count
        class_counts[char_classes[a]] += count
        class_bigram_counts[char_classes[a], char_classes[b]] += count

    def estimate_probability(transition_id: int, a: int, b: int) -> float:
        class_prob = (
            (class_bigram_counts[char_classes[a], char_classes[b]] + 1)
            / (class_counts[char_classes[a]] + len(_CHAR_CLASSES))
            / len(char_classes[b])
        )
        bigram_prob = (counts.get(transition_id, 0) + class_prob) / (char_counts[a] + 1)
        return (
            _CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * bigram_prob
        )

    return [
        estimate_probability(transition_id, *bigram)
        for transition_id, bigram in enumerate(bigrams)
    ]


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Generate a non-random sample: up to three words in a common naming style, a long number or a repeated character."""

    def random_index(salt: Column | str, num_choices: Column | int) -> Column:
        return pmod(F.hash(seed, lit(salt)), lit(num_choices))

    def apply_naming_style(parts: Column) -> Column:
        capitalised = transform(parts, lambda part: initcap(part))
        number = random_index("number", 3000).cast("string")
        styles = [
            *(array_join(parts, separator) for separator in ("", "_", "-", "/")),
            *(upper(array_join(parts, separator)) for separator in ("", "_")),
            *(array_join(capitalised, separator) for separator in ("", "-")),
            concat(parts[0], capitalised[1], capitalised[2]),
            concat(parts[0], capitalised[1], number),
            concat_ws("_", parts[0], number, parts[1]),
            concat_ws("-", number, F.abs(F.hash(seed).cast("bigint"))),
            repeat(
                substr(
                    lit(_ALPHABET), random_index("filler", len(_ALPHABET)) + 1, lit(1)
                ),
                8,
            ),
        ]
        return get(array(*styles), random_index("style", len(styles)))

    return _let(
        transform(
            lit([0, 1, 2]), lambda i: lower(get(words, random_index(i, size(words))))
        ),
        apply_naming_style,
    )


def _generate_random_key(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64_key = base64(unhex(digest))
    alphanumeric_key = translate(base64_key, "+/=", "")
    hex_key = left(digest, lit(24))
    single_case_keys = (
        convert_case(key)
        for key in (alphanumeric_key, hex_key)
        for convert_case in (upper, lower)
    )
    variants = [
        base64_key,
        translate(base64_key, "+/", "-_"),
        alphanumeric_key,
        *single_case_keys,
    ]
    return get(array(*variants), (seed % len(variants)).cast("int"))
