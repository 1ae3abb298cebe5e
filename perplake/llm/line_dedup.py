"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a duplicate run, so only the sequences between unique lines, called
strings, are sorted. In their suffix array, the occurrences of a run of ``d`` lines form an interval
in which every longest common prefix (LCP) is at least ``d``. The earliest position in an interval
is kept, and the rest are duplicates. Overlapping duplicates are merged into maximal runs and removed.

A short run can repeat by chance, so it is removed only if it appears in enough documents, as a
footer or licence line does. These runs are counted directly, without the suffix array.

Texts are read twice and shuffled at most once. Intermediate stages work on numeric ids, and
identical strings are sorted only once, regardless of how many documents contain them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from perplake.folders import ScratchSpace, materialize
from perplake.llm.columns import fingerprint, unique_column_name
from perplake.llm.suffix_array import SuffixArray, build_suffix_array, rank_block
from perplake.operators.scans import running_max, scan

_RUNS_TYPE = "array<struct<first_line: int, n_lines: int>>"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 30,
    min_documents: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    runs_column: str = "removed_runs",
) -> DataFrame:
    """Remove every line in a long or frequent run that has an earlier occurrence.

    Lines are split on ``\\n`` and compared exactly. A run is one or more consecutive lines. It is
    long if it has at least ``min_chars`` characters, including internal line breaks. A run of any
    length is frequent if it is not all whitespace and occurs in at least ``min_documents``
    documents. Occurrences are ordered by document id, then line number. The first occurrence of a
    line is always kept.

    Returns all rows and columns with the text replaced. ``runs_column`` is added or replaced, and
    lists each removed run's zero-based ``first_line`` and ``n_lines``. Null text stays null, and
    text with all lines removed becomes empty. Rows with the same id and text count as one document
    and get the same result. Null ids sort first, and texts that share an id are ordered by hash.
    """
    document_key = struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("version")
    )
    lines = split(text_column, "\n")
    with ScratchSpace(docs.sparkSession) as scratch:
        split_docs = docs.select(document_key.alias("document"), lines.alias("lines"))
        repeated_lines = _find_repeated_lines(split_docs, scratch)
        symbols = scratch.save(_build_symbol_strings(repeated_lines, min_chars))
        distinct_strings, duplicate_strings = _deduplicate_strings(symbols, scratch)
        long_runs = _find_long_duplicate_runs(
            build_suffix_array(distinct_strings, scratch), distinct_strings, scratch
        )
        frequent_runs = _find_frequent_duplicate_runs(
            _find_short_runs(repeated_lines, min_chars), min_documents, scratch
        )
        runs = materialize(
            _merge_overlapping_runs(
                long_runs.unionByName(duplicate_strings).unionByName(frequent_runs)
            )
        )

    join_key = unique_column_name(docs, "document")
    temp_runs_column = unique_column_name(docs, "found")
    joined = docs.withColumn(join_key, document_key).join(
        runs.toDF(join_key, temp_runs_column), join_key, "left"
    )
    deduplicated_text = _remove_runs(lines, col(temp_runs_column))
    text = when(col(temp_runs_column).isNull(), col(text_column)).otherwise(
        deduplicated_text
    )
    removed_runs = coalesce(temp_runs_column, array().cast(_RUNS_TYPE))
    return joined.withColumns({text_column: text, runs_column: removed_runs}).drop(
        join_key, temp_runs_column
    )


def _find_repeated_lines(split_docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the lines that occur more than once, dictionary-encoded as ``symbol``."""
    exploded = split_docs.select(
        "document", posexplode_outer("lines").alias("line_no", "line")
    )
    lines = scratch.save(
        exploded.filter(col("line").isNotNull()).select(
            "document",
            "line_no",
            (length("line") + 1).alias("chars"),
            col("line").rlike(r"(?U)\S").alias("has_text"),
            fingerprint("line").alias("content"),
        )
    )
    repeated_hashes = lines.groupBy("content").count().filter(col("count") > 1)
    alphabet = repeated_hashes.select(
        "content", monotonically_increasing_id().alias("symbol")
    )
    return scratch.save(lines.join(scratch.save(alphabet), "content").drop("content"))


def _add_string_offsets(lines: DataFrame) -> DataFrame:
    """Add a ``string`` id shared by consecutive lines, and ``start`` and ``end`` character offsets."""
    distinct_lines = lines.repartitionByRange("document").distinct()
    document_window = Window.partitionBy("document").orderBy("line_no")
    return distinct_lines.withColumns(
        {
            "string": col("line_no") - row_number().over(document_window),
            "end": F.sum("chars").over(document_window),
        }
    ).withColumn("start", col("end") - col("chars"))


def _build_symbol_strings(lines: DataFrame, min_chars: int) -> DataFrame:
    """Number the lines in corpus order and split them into strings at gaps in the line numbers.

    ``min_depth`` is the number of lines a run starting at this line needs to reach ``min_chars``,
    or null if it cannot. Runs longer than ``max_depth`` reach it even without their first line, so
    they do not need to be checked.
    """
    with_offsets = _add_string_offsets(lines.drop("has_text"))
    string_window = Window.partitionBy("document", "string")

    def count_lines_in_range(offset_column: str) -> Column:
        return count("*").over(
            string_window.orderBy(offset_column).rangeBetween(0, min_chars)
        )

    is_long_enough = F.max("end").over(string_window) - col("start") > min_chars
    with_depths = with_offsets.select(
        "document",
        "line_no",
        "symbol",
        count("*").over(string_window).alias("length"),
        (F.max("line_no").over(string_window) - col("line_no") + 1).alias("remaining"),
        when(is_long_enough, count_lines_in_range("start")).alias("min_depth"),
        greatest(count_lines_in_range("start"), count_lines_in_range("end")).alias(
            "max_depth"
        ),
        F.sum("chars").over(string_window).alias("chars"),
    )
    candidates = with_depths.filter(col("chars") > min_chars).sortWithinPartitions(
        "document", "line_no"
    )
    return candidates.withColumn("place", monotonically_increasing_id()).drop("chars")


def _deduplicate_strings(
    symbols: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the symbols of each string's first occurrence, and duplicates as ``[first, end)`` ranges.

    Duplicates need no sorting: each of their suffixes equals an earlier one in the first occurrence.
    """
    with_string_id = symbols.withColumn("string", col("place") + col("remaining"))
    positional_hash = fingerprint(struct("remaining", "symbol"))
    content_hash = struct(
        bit_xor(positional_hash["high"]), bit_xor(positional_hash["low"])
    )
    strings = with_string_id.groupBy("string").agg(content_hash.alias("content"))
    first_occurrences = scratch.save(
        strings.groupBy("content").agg(F.min("string").alias("string")).select("string")
    )
    first_lines = with_string_id.filter(col("remaining") == col("length"))
    duplicates = first_lines.join(first_occurrences, "string", "left_anti").select(
        *_run_columns(col("length"))
    )
    return (
        scratch.save(
            with_string_id.join(first_occurrences, "string", "left_semi").drop("string")
        ),
        duplicates,
    )


def _run_columns(n_lines: Column) -> list[Column]:
    end = (col("line_no") + n_lines).cast("int")
    return [col("document"), col("line_no").alias("first"), end.alias("end")]


def _find_long_duplicate_runs(
    suffix_array: SuffixArray, symbols: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the long runs that have an earlier occurrence, as ``[first, end)`` line ranges."""
    run_starts = symbols.filter(col("min_depth").isNotNull())
    depths = suffix_array.entries.join(run_starts, "place").select(
        "rank",
        "place",
        "lcp",
        explode(sequence("min_depth", "max_depth")).alias("depth"),
    )
    # An interval's id is its first rank, where the LCP with the previous suffix is below the depth.
    interval_agg = {
        "interval": running_max(when(col("lcp") < col("depth"), col("rank")))
    }
    members = scratch.save(
        scan(depths, ["depth"], ["rank"], interval_agg, block=rank_block("rank"))
    )
    first_occurrences = members.groupBy("depth", "interval").agg(
        F.min("place").alias("place")
    )
    prefix_matches = members.join(
        first_occurrences, ["depth", "place"], "left_anti"
    ).select("place", "depth")
    # A suffix that shares its entry with an earlier suffix is a duplicate over its full length.
    full_matches = suffix_array.ranks.join(
        suffix_array.entries, "place", "left_anti"
    ).select("place")
    duplicates = run_starts.join(
        prefix_matches.unionByName(full_matches, allowMissingColumns=True), "place"
    )
    return duplicates.select(*_run_columns(coalesce("depth", "remaining")))


def _find_short_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the runs under ``min_chars`` that have exactly one non-blank line, with their ``symbols``.

    Runs with more non-blank lines are covered by these sub-runs, which occur wherever the full run does.
    """
    lookahead_window = (
        Window.partitionBy("document", "string")
        .orderBy("start")
        .rangeBetween(0, min_chars)
    )
    lookahead = collect_list(struct("symbol", "end", "has_text")).over(lookahead_window)
    run = F.slice("ahead", 1, col("depth"))
    return (
        _add_string_offsets(lines.filter(col("chars") <= min_chars))
        .withColumn("ahead", lookahead)
        .withColumn("depth", explode(sequence(lit(1), size("ahead"))))
        .filter(array_max(run["end"]) - col("start") <= min_chars)
        .filter(size(array_remove(run["has_text"], False)) == 1)
        .select(*_run_columns(col("depth")), run["symbol"].alias("symbols"))
    )


def _find_frequent_duplicate_runs(
    runs: DataFrame, min_documents: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all but the first occurrence of each run found in at least ``min_documents`` documents."""
    runs = scratch.save(runs)
    position = struct("document", "first")
    first_occurrences = (
        runs.groupBy("symbols")
        .agg(
            F.min(position).alias("original"),
            count_distinct("document").alias("documents"),
        )
        .filter(col("documents") >= min_documents)
    )
    duplicates = runs.join(scratch.save(first_occurrences), "symbols").filter(
        position != col("original")
    )
    return duplicates.select("document", "first", "end")


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs and collect them into one sorted list per document."""
    document_window = Window.partitionBy("document").orderBy("first", "end")
    previous_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = runs.withColumn(
        "opens", coalesce(col("first") > previous_max_end, lit(True))
    )
    merged_run = struct(
        F.min("first").alias("first_line"),
        (F.max("end") - F.min("first")).alias("n_lines"),
    )
    return (
        with_start_flag.withColumn("number", count_if("opens").over(document_window))
        .groupBy("document", "number")
        .agg(merged_run.alias("run"))
        .groupBy("document")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    """Drop the lines covered by ``runs`` and join the rest with newlines."""

    def build_mask(run: Column, index: Column) -> Column:
        previous_run = get(runs, index - 1)
        gap = run["first_line"] - coalesce(
            previous_run["first_line"] + previous_run["n_lines"], lit(0)
        )
        gap_mask = array_repeat(lit(False), gap)
        return concat(gap_mask, array_repeat(lit(True), run["n_lines"]))

    removal_mask = flatten(transform(runs, build_mask))
    retained_lines = zip_with(
        lines,
        removal_mask,
        lambda line, is_removed: when(is_removed, None).otherwise(line),
    )
    return array_join(retained_lines, "\n")
