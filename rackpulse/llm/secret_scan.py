"""Detect credentials in text using fixed regex patterns and a Markov-model randomness score.

One character-level model is trained on random strings and another on ordinary identifiers. A string is flagged
as a secret if it is far more likely under the first. Unlike an entropy threshold, this does not flag long
identifiers such as `parseHttpResponseHeaders`. Training and scanning use only Spark SQL functions, and the scan
requires no shuffle.
"""

import codecs
import json
import math
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    base64,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    explode,
    from_json,
    get,
    initcap,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from rackpulse.llm.corpus import bounded_sample, select_id_and_text

ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    Capture group `group` holds the secret and must end where the match ends. Values with fewer than `shortest`
    characters are ignored.
    """

    kind: str
    expression: str
    group: int
    shortest: int

    def found_in(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.expression), 0)


ASSIGNMENT_PATTERN = SecretPattern(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    2,
    12,
)
# Every match of these patterns is contained in a match of `CANDIDATE_PATTERN`.
KEY_PATTERNS = (
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)
FIXED_PATTERNS = (ASSIGNMENT_PATTERN, *KEY_PATTERNS)
# Java's regex engine uses one lookup table for explicitly listed characters but tests ranges sequentially.
CANDIDATE_PATTERN = SecretPattern("random", f"[{ALPHABET}]{{16,}}", 0, 16)
SECRET_KINDS = tuple(pattern.kind for pattern in (*FIXED_PATTERNS, CANDIDATE_PATTERN))

# Prefilter: every qualifying assignment contains this pattern, which is much cheaper to match than the key names.
_ASSIGNED_VALUE_REGEX = (
    f"""[:=] *["']?[.={ALPHABET}]{{{ASSIGNMENT_PATTERN.shortest}}}"""
)

# Common words in identifiers, so that the model learns such identifiers even from a prose-only corpus.
_CODE_WORDS = """
    abstract access account action adapter address api application array async attribute auth backup base block
    buffer build button byte cache callback change check class click client column command component config
    connection content context controller copy count create current custom data debug default delete dialog
    display document download element enable error event exception execute export factory field file filter find
    format frame function get global graph group handler header helper html http image impl index info init input
    instance interface item java job json key label layout length library link list load local lock log manager
    map max message method min model module name network node null number object offset open option output
    package page parse path pixel player plugin policy process project property provider proxy public query queue
    read release remove request resource response result row save schema search select server service session set
    size socket source sql start state status storage stream string style system table task template test text
    thread time to type update url user utils validate value version view widget window worker write xml zone
""".split()

_WORDS_PER_NAME = 3
_NAMES_PER_DOCUMENT = 24
_SMOOTHING = 64
_MILLIBITS_PER_BIT = 1000


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once. Spark has no subexpression elimination across lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that adds a single literal to the query plan instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<int>")


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling in O(n log n). Appending one running total at a time would be O(n^2)."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return _evaluate_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), ceil(log2(size(arr)))), arr, add_shifted
        ),
    )


def _transition_indices(value: Column) -> Column:
    """Return the index of each character transition. The first transition is from a dedicated start state."""
    characters = regexp_extract_all(value, lit(f"[{ALPHABET}]"), 0)
    code_lookup = _array_literal([ALPHABET.find(chr(code)) + 1 for code in range(128)])
    codes = transform(
        characters, lambda character: get(code_lookup, F.ascii(character))
    )

    def encode_transitions(arr: Column) -> Column:
        return transform(
            arr,
            lambda code, i: coalesce(get(arr, i - 1), lit(0)) * len(ALPHABET)
            + code
            - 1,
        )

    return _evaluate_once(codes, encode_transitions)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of the random-string model to the identifier model, in millibits."""

    ratios: tuple[int, ...]

    def bits(self, value: Column) -> Column:
        """Return a string's randomness score (log-likelihood ratio in bits), skipping characters not in `ALPHABET`."""
        ratio_lookup = _array_literal(self.ratios)
        total = aggregate(
            _transition_indices(value),
            lit(0).cast("long"),
            lambda acc, transition: acc + get(ratio_lookup, transition),
        )
        return total / _MILLIBITS_PER_BIT


def _character_class(character: str) -> str:
    return next(
        (
            predicate
            for predicate in ("islower", "isupper", "isdigit")
            if getattr(character, predicate)()
        ),
        character,
    )


def _transition_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Estimate each transition's probability, smoothed towards that of its character-class transition."""
    pairs = [
        (prev_char, next_char) for prev_char in f"^{ALPHABET}" for next_char in ALPHABET
    ]
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    class_sizes = Counter(map(_character_class, ALPHABET))
    for transition, count in counts.items():
        prev_char, next_char = pairs[transition]
        char_totals[prev_char] += count
        class_pair_counts[
            _character_class(prev_char), _character_class(next_char)
        ] += count
        class_totals[_character_class(prev_char)] += count

    def estimate_probability(transition: int, prev_char: str, next_char: str) -> float:
        prev_class = _character_class(prev_char)
        next_class = _character_class(next_char)
        prior = (
            class_pair_counts[prev_class, next_class] / class_sizes[next_class] + 1
        ) / (class_totals[prev_class] + len(ALPHABET))
        return (counts.get(transition, 0) + _SMOOTHING * prior) / (
            char_totals[prev_char] + _SMOOTHING
        )

    return [
        estimate_probability(transition, *pair) for transition, pair in enumerate(pairs)
    ]


def fit_randomness(samples_df: DataFrame) -> RandomnessModel:
    """Train both Markov models on a DataFrame of any size with `sample` and `is_random` columns.

    Rows containing nulls are ignored. If either label is absent, the model flags nothing as random.
    """
    transitions_df = samples_df.select(
        "is_random", explode(_transition_indices(col("sample"))).alias("step")
    ).dropna()
    count_rows = (
        transitions_df.groupBy("is_random", "step")
        .count()
        .take(2 * len(ALPHABET) * (len(ALPHABET) + 1))
    )
    counts = [
        {
            transition: count
            for label, transition, count in count_rows
            if label == target_label
        }
        for target_label in (True, False)
    ]
    random_probs, identifier_probs = (
        _transition_probabilities(label_counts if all(counts) else {})
        for label_counts in counts
    )
    return RandomnessModel(
        tuple(
            round(_MILLIBITS_PER_BIT * math.log2(p / q))
            for p, q in zip(random_probs, identifier_probs)
        )
    )


def _format_identifier(words: Column, seed: Column) -> Column:
    """Join words into an identifier in a naming style chosen by `seed`, occasionally adding a number after a word."""

    def add_numeric_suffix(word: Column, i: Column) -> Column:
        delimiter = get(lit(["", "", " "]), pmod(F.hash(seed, i), 24))
        number = pmod(F.hash(i, seed), when(F.hash(seed) % 4 == 0, 2030).otherwise(65))
        return concat_ws("", word, concat(delimiter, number.cast("string")))

    phrase = lower(array_join(transform(words, add_numeric_suffix), " "))
    pascal_case = replace(initcap(phrase), lit(" "))
    delimited = [translate(phrase, " ", separator) for separator in ("_", "-", "/", "")]
    camel_case = concat(substring(phrase, 1, 1), substr(pascal_case, lit(2)))
    train_case = translate(initcap(phrase), " ", "-")
    styles = [
        pascal_case,
        camel_case,
        train_case,
        *delimited,
        upper(delimited[0]),
        upper(delimited[-1]),
    ]
    return get(array(*styles), pmod(seed, len(styles)).cast("int"))


def generate_labelled_samples(
    documents_df: DataFrame, max_documents: int = 2000
) -> DataFrame:
    """Generate synthetic training samples from up to `max_documents` documents of an unlabelled corpus.

    Negative samples are identifiers built from a document's words and from words common in code.
    Positive (random) samples are digests of those identifiers, in encodings commonly used for keys.
    """
    sampled_df = bounded_sample(
        select_id_and_text(documents_df), "doc_id", max_documents
    )
    repartitioned_df = sampled_df.repartition(
        documents_df.sparkSession.sparkContext.defaultParallelism
    )
    document_words = regexp_extract_all(
        "text", lit(r"\b(?:[A-Z]?[a-z]{2,19}|[A-Z]{2,15})\b"), 0
    )
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")

    def generate_identifiers(words: Column, seed: Column) -> Column:
        def build_identifier(sample_index: Column) -> Column:
            hashes = [
                F.hash(seed, sample_index, lit(i)) for i in range(_WORDS_PER_NAME)
            ]
            sampled_words = array(
                *(get(words, pmod(hash_value, size(words))) for hash_value in hashes)
            )
            return _evaluate_once(
                sampled_words,
                lambda arr: _format_identifier(arr, xxhash64(seed, sample_index)),
            )

        return when(
            size(words) > 0,
            transform(sequence(lit(1), lit(_NAMES_PER_DOCUMENT)), build_identifier),
        )

    vocabularies_df = repartitioned_df.select(
        xxhash64("doc_id", "text").alias("seed"),
        explode(array(document_words, code_words)),
    )
    identifiers_df = vocabularies_df.select(
        explode(generate_identifiers(col("col"), col("seed"))).alias("name")
    )
    digest = sha2("name", 256)
    encoded = base64(unhex(digest))
    alphanumeric = translate(encoded, "+/", "")
    encodings = [
        encoded,
        translate(encoded, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
        digest,
    ]
    random_sample = substring(
        get(array(*encodings), pmod(F.hash("name"), len(encodings))), 1, 32
    )
    return identifiers_df.select(
        stack(lit(2), "name", lit(False), random_sample, lit(True)).alias(
            "sample", "is_random"
        )
    )


def _locate_match_spans(
    text: Column,
    pattern: SecretPattern,
    matches: Column,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of matches that qualify as secrets. End offsets are prefix sums of gap and match lengths."""

    def extract_secret(match: Column) -> Column:
        return (
            regexp_extract(match, pattern.expression, pattern.group)
            if pattern.group
            else match
        )

    def measure_match(match: Column) -> Column:
        secret = extract_secret(match)
        is_long_enough = F.length(secret) >= pattern.shortest
        secret_length = when(
            is_long_enough & predicate(secret) if predicate else is_long_enough,
            F.length(secret),
        )
        return struct(F.length(match).alias("whole"), secret_length.alias("secret"))

    def build_span(length: Column, end: Column) -> Column:
        start = (end - length["whole"]).alias("start")
        rank = lit(SECRET_KINDS.index(pattern.kind)).alias("rank")
        span = struct(
            start, rank, end.alias("end"), (end - length["secret"]).alias("value_start")
        )
        return when(length["secret"].isNotNull(), span)

    def locate_spans(lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern.expression), 1, size(lengths))
        ends = _prefix_sums(
            zip_with(
                gaps,
                lengths["whole"],
                lambda gap, match_length: F.length(gap) + match_length,
            )
        )
        spans = array_compact(zip_with(lengths, ends, build_span))
        return when(
            exists(lengths["secret"], lambda length: length.isNotNull()), spans
        ).otherwise(array())

    return _evaluate_once(transform(matches, measure_match), locate_spans)


def find_secret_spans(
    text: Column, model: RandomnessModel, min_bits: float = 16.0
) -> Column:
    """Return all matches as (`kind`, `start`, `end`, `value_start`), sorted by start, then `SECRET_KINDS` order.

    Offsets are zero-based code point positions, and ends are exclusive. `value_start` is where the secret itself
    begins, which in an assignment is after the key name. Each fixed pattern contributes its leftmost
    non-overlapping matches. Candidates that the model scores at `min_bits` or higher are added as `random`.
    Kinds are detected independently, so one secret may be reported under several. A null text has no secrets.
    """

    def find_pattern_spans(pattern: SecretPattern, prefilter: Column) -> Column:
        return _locate_match_spans(
            text, pattern, when(prefilter, pattern.found_in(text))
        )

    def find_all_spans(candidates: Column) -> Column:
        assignment_spans = find_pattern_spans(
            ASSIGNMENT_PATTERN, text.rlike(_ASSIGNED_VALUE_REGEX)
        )
        key_spans = (
            find_pattern_spans(
                pattern, array_join(candidates, " ").rlike(pattern.expression)
            )
            for pattern in KEY_PATTERNS
        )
        random_spans = _locate_match_spans(
            text,
            CANDIDATE_PATTERN,
            candidates,
            lambda value: model.bits(value) >= min_bits,
        )
        return concat(assignment_spans, *key_spans, random_spans)

    def label_span(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span["rank"])
        return struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "value_start")),
        )

    return transform(
        sort_array(_evaluate_once(CANDIDATE_PATTERN.found_in(text), find_all_spans)),
        label_span,
    )


def scan_secrets(
    documents_df: DataFrame,
    model: RandomnessModel | None = None,
    min_bits: float = 16.0,
) -> DataFrame:
    """Scan each full text with `find_secret_spans`, returning `doc_id` and `spans` for every row regardless of ID.

    If no model is given, one is trained on the output of `generate_labelled_samples` for the documents. Null and
    empty texts have no spans, empty input produces no rows, and other columns are ignored.
    """
    model = model or fit_randomness(generate_labelled_samples(documents_df))
    return select_id_and_text(documents_df).select(
        "doc_id", find_secret_spans(col("text"), model, min_bits).alias("spans")
    )


def _slice_utf32(utf32_bytes: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by byte offset, avoiding the linear scan that `substring` performs on strings."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
    return decode(
        concat(
            lit(codecs.BOM_UTF32_BE),
            substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def redact_secrets(
    documents_df: DataFrame,
    model: RandomnessModel | None = None,
    min_bits: float = 16.0,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in `text` with `marker`, merging overlapping or adjacent secrets.

    All rows and columns are preserved, and each row's full text is scanned independently, regardless of ID.
    Null texts remain null, and empty input produces no rows.
    """
    model = model or fit_randomness(generate_labelled_samples(documents_df))
    text = col("text").cast("string")

    def rebuild_text(context: Column) -> Column:
        # With starts and ends sorted independently, the gaps between secrets run exactly from end n to start n + 1.
        def extract_gap(end: Column, i: Column) -> Column:
            next_start = coalesce(
                get(context["starts"], i), shiftright(F.length(context["wide"]), 2)
            )
            is_first_or_last = i.isin(0, size(context["starts"]))
            return when(
                is_first_or_last | (next_start > end),
                _slice_utf32(context["wide"], end, next_start),
            )

        return array_join(
            transform(array_prepend(context["ends"], 0), extract_gap), marker
        )

    def redact_spans(spans: Column) -> Column:
        starts = sort_array(spans["value_start"]).alias("starts")
        ends = sort_array(spans["end"]).alias("ends")
        context = struct(starts, ends, encode(text, "UTF-32").alias("wide"))
        return when(size(spans) > 0, _evaluate_once(context, rebuild_text)).otherwise(
            text
        )

    return documents_df.withColumn(
        "text", _evaluate_once(find_secret_spans(text, model, min_bits), redact_spans)
    )
