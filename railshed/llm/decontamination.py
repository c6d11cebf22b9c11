"""Detect benchmark contamination in a corpus, including copies with altered numbers, names and units.

Documents and benchmark items are normalised to templates, in which those tokens become typed placeholders
(slots), and joined on hashes of short template windows (n-grams). Slot substitutions must be consistent within
a match: "Tom ... Tom" may become "Ana ... Ana" but not "Ana ... Raj". Only built-in DataFrame functions are used.

A Bloom filter built from the benchmark windows discards nearly all corpus windows before any shuffle. Documents
and items that share a rare window become candidate pairs, which are then fully verified. Any other item can match
only on its set of common windows (its ``wording``), which is verified once for all items that share it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.functions.columns import bind_once
from railshed.llm.bloom import BloomFilter
from railshed.llm.dataflow import salted_left_join, store
from railshed.operators.columns import add_column_evaluated_once
from railshed.operators.joins import broadcast_if_small

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Units of length, mass, volume, time, speed, currency and percentage. Matched only directly after a number.
UNITS = """
    mm cm m km ft yd mi millimeters? millimetres? centimeters? centimetres? meters? metres?
    kilometers? kilometres? inch inches foot feet yards? miles?
    mg g kg lbs? oz grams? kilograms? pounds? ounces? tons? tonnes?
    ml l liters? litres? gallons? cups?
    s h secs? mins? hrs? seconds? minutes? hours? days? weeks? months? years?
    mph kph knots? dollars? cents? euros? yen rupees? percent degrees?
""".split()

# English words used to spell out integers. Consecutive number words are tokenised as a single number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Scripts written without spaces, tokenised per character: Thai, Lao, Burmese, Khmer, kana and Chinese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def _trie_regex(words: list[str]) -> str:
    """Build a regex that matches any of the words, structured as a trie so that mismatches fail fast."""
    prefixes = dict.fromkeys(word[:1] for word in words)
    branches = [
        prefix
        and prefix + _trie_regex([word[1:] for word in words if word[:1] == prefix])
        for prefix in prefixes
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


_LETTERS = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{UNSPACED}]]]"
_NUMBER_WORD = rf"(?i:{_trie_regex(NUMBER_WORDS)})(?!{_LETTERS})"
_WORD = rf"{_NUMBER_WORD}(?:(?:-|\s++){_NUMBER_WORD})*+|{_LETTERS}++|\p{{N}}++(?:[.,]\p{{N}}++)*+|\p{{L}}\p{{M}}*+"

# These patterns expect tokenised text in which each word is prefixed with "|".
_NUMBER = rf"\|(?:\p{{N}}|{_NUMBER_WORD})[^|]*+"
_UNIT_AFTER_NUMBER = rf"{NUMBER}\|(?i:{'|'.join(UNITS)})(?![^|])"
_CAPITALISED = r"\|\p{Lu}\p{Ll}[^|]*+"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that determine whether a document contains a benchmark item.

    Consistent runs of at least ``window`` words must cover either a ``min_coverage`` fraction of the item or
    ``min_matched_words`` of its words. An item shorter than the window, even a single word, must match in full.
    A window with fewer than ``min_fixed_words`` non-placeholder words must match literally.

    Runs are consistent if their names map one-to-one and at least a ``min_consistency`` fraction of their slots
    map each value to a single replacement. ``min_matched_words`` consecutive unchanged words always match.

    The last two settings affect performance only. Windows shared by more than ``max_sharing`` items, such as
    those of an instruction prompt, are compared once per group of items with the same common windows.
    ``filter_bytes`` caps the size of the Bloom filter sent to every task.
    """

    window: int = 8
    min_coverage: float = 0.6
    min_matched_words: int = 13
    min_fixed_words: int = 3
    min_consistency: float = 0.8
    max_sharing: int = 16
    filter_bytes: int = 8 << 20


def _casefold(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, UNIT, NAME)


def _with_row_key(df: DataFrame, id_column: str, key: str) -> DataFrame:
    """Add a row key that hashes the id and text, to distinguish rows with null or duplicate ids."""
    return df.select(id_column, F.xxhash64(id_column, "text").alias(key), "text")


def build_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``words`` array, excluding punctuation, and a ``template`` array of equal length.

    Each input row produces two rows. ``view`` 1 treats every capitalised word as a name. View 0 masks no
    names, so that a copy with different casing still matches.
    """
    tokenised = df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD), 0)
    ).drop("text")
    numbers_masked = F.regexp_replace(
        F.concat_ws("|", F.lit(""), "words"), _NUMBER, f"|{NUMBER}"
    )
    templated = tokenised.withColumn(
        "template",
        F.regexp_replace(numbers_masked, _UNIT_AFTER_NUMBER, f"{NUMBER}|{UNIT}"),
    )
    names_masked = F.regexp_replace("template", _CAPITALISED, f"|{NAME}")
    views = templated.select(
        "*", F.posexplode(F.array("template", names_masked)).alias("view", "line")
    )
    return views.withColumn(
        "template", F.split(_casefold(F.substr("line", F.lit(2))), r"\|")
    ).drop("line")


def _sliding_windows(templated: DataFrame) -> DataFrame:
    """Explode ``words`` and ``template`` into ``width``-word windows with a ``start`` and template hash (``shape``)."""
    last_start = F.size("words") - F.col("width") + 1
    starts = templated.withColumn(
        "start", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    )
    slices = {name: F.slice(name, "start", "width") for name in ("words", "template")}
    return (
        add_column_evaluated_once(starts, "shape", F.xxhash64(slices["template"]))
        .withColumns(slices)
        .drop("width")
    )


def _window_hash(rules: MatchRules) -> Column:
    """Return a window's join key: the hash of its template, or of its literal words if it is mostly placeholders."""
    fixed_word_count = F.size(F.filter("template", lambda word: ~_is_placeholder(word)))
    literal_hash = F.xxhash64("shape", _casefold(F.array_join("words", "|")))
    return F.when(fixed_word_count >= rules.min_fixed_words, F.col("shape")).otherwise(
        literal_hash
    )


def _meets_match_threshold(words: Column, rules: MatchRules) -> Column:
    return (words / F.col("item_length") >= rules.min_coverage) | (
        words >= rules.min_matched_words
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Split benchmark items into windows and count the items that contain each window (``sharing``)."""
    items = build_templates(_with_row_key(benchmark, "item_id", "item_key")).withColumn(
        "item_length", F.size("words")
    )
    raw_windows = _sliding_windows(
        items.filter("item_length > 0").withColumn(
            "width", F.least("item_length", F.lit(rules.window))
        )
    )
    windows = store(raw_windows.withColumn("hash", _window_hash(rules)).distinct())
    item_counts = windows.groupBy("hash").agg(
        F.count_distinct("item_key").alias("sharing")
    )
    with_counts = salted_left_join(windows, item_counts, "hash", "item_key")
    return store(
        with_counts.withColumnsRenamed({"words": "item_words", "start": "item_start"})
        .drop("view")
        .distinct()
    )


def _group_by_common_windows(
    common_windows: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Group items by their common windows, ignoring the start offset, and return the windows and members.

    Each set of windows is represented as a synthetic item with no id or length, keyed by the members' ``wording``
    hash. Members of equal length form a ``group``, within which ``rank`` orders them by id.
    """
    item_spec = Window.partitionBy("item_key")
    rebased = common_windows.withColumn(
        "item_start", F.col("item_start") - F.min("item_start").over(item_spec) + 1
    )
    wording_hash = F.xxhash64(
        F.sort_array(
            F.collect_list(F.xxhash64("item_start", "hash", "template", "item_words"))
        )
    )
    members = store(
        rebased.groupBy("item_key", "item_id", "item_length")
        .agg(wording_hash.alias("wording"))
        .withColumn("group", F.xxhash64("wording", "item_length"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("group").orderBy("item_id", "item_key")
            ),
        )
    )

    # Prefix filtering: an item's most frequent windows need not be probed while their cumulative coverage is
    # below the match threshold, because any match must also include a rarer window.
    # Each start position has at most two windows, one per view, so a full frame always meets the threshold.
    cumulative_spec = item_spec.orderBy(
        F.desc("sharing"), "item_start", "hash"
    ).rowsBetween(-2 * rules.min_matched_words, 0)
    positions = F.sequence("item_start", F.col("item_start") + F.size("template") - 1)
    with_coverage = rebased.withColumn(
        "covered",
        _count_distinct(F.flatten(F.collect_list(positions).over(cumulative_spec))),
    )
    windows = (
        with_coverage.join(members.select("item_key", "wording"), "item_key")
        .groupBy("wording", "item_start", "hash", "template", "item_words")
        .agg(F.max(_meets_match_threshold(F.col("covered"), rules)).alias("is_probe"))
    )
    return store(windows.withColumnRenamed("wording", "item_key")), members


def _candidate_document_windows(
    docs: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from the benchmark index."""
    bloom_filter = BloomFilter.of(
        index.select(F.explode(F.array("shape", "hash"))), rules.filter_bytes
    )
    widths = index.agg(F.collect_set(F.size("template"))).first()[0] or [rules.window]
    templated = build_templates(_with_row_key(docs, "doc_id", "doc_key")).withColumn(
        "width", F.explode(F.lit(widths))
    )
    prefiltered = add_column_evaluated_once(
        _sliding_windows(templated).filter(bloom_filter.may_hold("shape")),
        "hash",
        _window_hash(rules),
    )
    return store(
        prefiltered.filter(bloom_filter.may_hold("hash")).select(
            "doc_id", "doc_key", "start", "words", "hash"
        )
    )


def _candidate_pairs(doc_windows: DataFrame, index: DataFrame) -> DataFrame:
    """Return the distinct document-item pairs that share a window marked ``is_probe``."""
    probes = index.filter("is_probe").select("hash", "item_key").distinct()
    joined = salted_left_join(
        doc_windows.select("doc_key", "hash"), probes, "hash", "doc_key"
    )
    return store(joined.select("doc_key", "item_key").dropna().distinct())


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _is_consistent(rules: MatchRules) -> Column:
    """Check that the match at one alignment offset has consistent substitutions or a long unchanged run.

    Reads ``places`` (matched positions), ``slots`` (their placeholders) and ``changed`` (substituted positions).
    """

    def count_conflicts(slots: Column, side: str) -> Column:
        return _count_distinct(
            F.arrays_zip(slots["asked"], slots["found"])
        ) - _count_distinct(slots[side])

    def has_long_run(positions: Column) -> Column:
        offset = rules.min_matched_words - 1
        return F.array_contains(
            F.transform(
                positions, lambda pos, i: F.get(positions, i + offset) == pos + offset
            ),
            True,
        )

    slots = F.col("slots")
    name_slots = F.filter("slots", lambda slot: slot["is_name"])
    is_one_to_one = (count_conflicts(name_slots, "asked") == 0) & (
        count_conflicts(name_slots, "found") == 0
    )
    meets_min_consistency = F.size(slots) - count_conflicts(
        slots, "asked"
    ) >= rules.min_consistency * F.size(slots)
    return (is_one_to_one & meets_min_consistency) | bind_once(
        F.sort_array(F.array_except("places", "changed")), has_long_run
    )


def _align_matches(
    doc_windows: DataFrame, pairs: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """Align the matching windows of each candidate pair and compute match metrics over its consistent runs."""
    pair_columns = ["doc_id", "doc_key", "item_id", "item_key", "item_length"]
    item_windows = salted_left_join(pairs, index, "item_key", "doc_key").hint("merge")
    aligned = doc_windows.join(item_windows, ["doc_key", "hash"]).select(
        *pair_columns,
        "item_start",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.posexplode(F.arrays_zip("template", "item_words", "words")).alias(
            "step", "word"
        ),
    )
    position = (F.col("item_start") + F.col("step")).alias("place")
    template_token = F.col("word.template")
    item_word = _casefold(F.col("word.item_words")).alias("asked")
    doc_word = _casefold(F.col("word.words")).alias("found")
    slot = F.when(
        _is_placeholder(template_token),
        F.struct(
            position, item_word, doc_word, (template_token == NAME).alias("is_name")
        ),
    )
    runs = aligned.groupBy(*pair_columns, "shift").agg(
        F.collect_set(position).alias("places"), F.collect_set(slot).alias("slots")
    )

    changed_positions = F.filter("slots", lambda slot: slot["asked"] != slot["found"])[
        "place"
    ]
    consistent_runs = runs.withColumn("changed", changed_positions).filter(
        _is_consistent(rules)
    )
    return (
        consistent_runs.withColumn("place", F.explode("places"))
        .groupBy(*pair_columns)
        .agg(
            F.min(F.col("place") + F.col("shift") - 1).alias("first_word"),
            F.size(F.collect_set("place")).alias("matched_words"),
            F.expr(
                "size(collect_set(IF(array_contains(changed, place), place, NULL)))"
            ).alias("changed_slots"),
        )
    )


def _expand_group_matches(
    group_matches: DataFrame,
    pairs: DataFrame,
    members: DataFrame,
    rules: MatchRules,
    list_all: bool,
) -> DataFrame:
    """Expand group-level matches to member items, excluding those already verified individually in ``pairs``."""
    groups = members.groupBy("wording", "group", "item_length").agg(
        F.max("rank").alias("size")
    )
    qualifying = salted_left_join(group_matches, groups, "wording", "doc_key").filter(
        _meets_match_threshold(F.col("matched_words"), rules)
    )
    paired_members = salted_left_join(pairs, members, "item_key", "doc_key").dropna(
        subset="group"
    )
    exclusions = paired_members.groupBy("doc_key", "group").agg(
        F.collect_list("rank").alias("judged")
    )

    verified_ranks = F.coalesce("judged", F.array())
    n_remaining = F.col("size") - F.size(verified_ranks)
    n_rows, n_items = (n_remaining, F.lit(1)) if list_all else (F.lit(1), n_remaining)
    ranks = F.slice(
        F.array_except(
            F.sequence(F.lit(1), F.size(verified_ranks) + n_rows), verified_ranks
        ),
        1,
        n_rows,
    )
    expanded = (
        qualifying.join(exclusions, ["doc_key", "group"], "left")
        .filter(n_remaining > 0)
        .withColumn("n_items", n_items)
    )
    member_key = F.xxhash64("group", "rank").alias("member")
    expanded = expanded.withColumn("rank", F.explode(ranks)).select(
        *group_matches.columns, "item_length", "n_items", member_key
    )
    return salted_left_join(
        expanded, members.select(member_key, "item_id"), "member", "doc_key"
    ).drop("member", "wording")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, list_all: bool
) -> DataFrame:
    """Compute the rows of :func:`find_leaks`, plus ``n_items``, the number of items each row represents.

    Unless ``list_all`` is set, items that match a document as a group collapse to one row with their smallest id.
    """
    index = _item_windows(benchmark, rules).withColumn(
        "is_probe", F.col("sharing") <= rules.max_sharing
    )
    is_leak = _meets_match_threshold(F.col("matched_words"), rules) & F.isnotnull(
        "item_length"
    )
    if (common_windows := index.filter("NOT is_probe")).isEmpty():
        doc_windows = _candidate_document_windows(docs, index, rules)
        leaks = (
            _align_matches(
                doc_windows, _candidate_pairs(doc_windows, index), index, rules
            )
            .filter(is_leak)
            .withColumn("n_items", F.lit(1))
        )
    else:
        group_windows, members = _group_by_common_windows(common_windows, rules)
        doc_windows = _candidate_document_windows(docs, index, rules)
        combined_index = index.unionByName(group_windows, allowMissingColumns=True)
        pairs = _candidate_pairs(doc_windows, combined_index)
        matches = store(_align_matches(doc_windows, pairs, combined_index, rules))
        group_matches = matches.filter("item_length IS NULL").drop(
            "item_id", "item_length"
        )
        member_leaks = _expand_group_matches(
            group_matches.withColumnRenamed("item_key", "wording"),
            pairs,
            members,
            rules,
            list_all,
        )
        leaks = (
            matches.filter(is_leak)
            .drop("item_key")
            .withColumn("n_items", F.lit(1))
            .unionByName(member_leaks)
        )
    coverage = (F.col("matched_words") / F.col("item_length")).alias("coverage")
    return leaks.select(
        "doc_id",
        "doc_key",
        "item_id",
        "first_word",
        "matched_words",
        coverage,
        "changed_slots",
        "n_items",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the benchmark items (``item_id``, ``text``) they contain.

    Returns ``doc_id``, ``doc_key`` (a hash of the document's id and text), ``item_id``, ``first_word``
    (the zero-based word offset of the match in the document), ``matched_words``, ``coverage`` (the fraction
    of the item matched) and ``changed_slots``. Full texts are compared, ignoring case, whitespace and
    punctuation. Null texts and texts with no words never match, duplicate rows are reported once, and empty
    input produces an empty result.
    """
    return _compute_leaks(docs, benchmark, rules, list_all=True).drop("n_items")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` for every input row, even if its id or text is null.

    Also returns ``item_id``, ``matched_words``, ``coverage`` and ``changed_slots`` for the item with the most
    matched words, breaking ties by smallest id. Uncontaminated rows have a null ``item_id`` and zero metrics.
    Other input columns are ignored.
    """
    metric_columns = ["matched_words", "coverage", "changed_slots"]
    best_match = F.min(
        F.struct((-F.col("matched_words")).alias("order"), "item_id", *metric_columns)
    )
    leaks = _compute_leaks(docs, benchmark, rules, list_all=False)
    leaks_by_doc = leaks.groupBy(F.struct("doc_id", "doc_key").alias("document")).agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    doc_keys = _with_row_key(docs, "doc_id", "doc_key").select(
        F.struct("doc_id", "doc_key").alias("document")
    )
    return doc_keys.join(leaks_by_doc, "document", "left").select(
        "document.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        *[F.zeroifnull(f"best.{name}").alias(name) for name in metric_columns],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving the input schema."""
    leaks = broadcast_if_small(
        _compute_leaks(docs, benchmark, rules, list_all=False)
        .select("doc_id", "doc_key")
        .distinct()
    )
    join_condition = F.expr(
        "doc.doc_id <=> leak.doc_id AND xxhash64(doc.doc_id, doc.text) = leak.doc_key"
    )
    return docs.alias("doc").join(leaks.alias("leak"), join_condition, "left_anti")
