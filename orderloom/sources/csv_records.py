"""Split large CSV files with multiline quoted fields into records in parallel.

Spark can split a file at line boundaries, but a task cannot tell whether its first line starts
inside quotes. Each chunk of lines is therefore summarized for both cases first. A prefix scan over
the summaries, one small row per chunk, resolves each chunk's initial quote state, so only the lines
of records that cross a chunk boundary are moved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import first_matching_label
from orderloom.runtime import checkpoint, materialize

# A quote opens a quoted field only as the field's first character. All quantifiers are possessive,
# so matching takes linear time and constant stack space regardless of file or field length.
QUOTED = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_FIELDS = f"{FIELD}(?:,{FIELD})*+"
_LINE_END = r"(?:\r?\n|\z)"
# Each match skips blank lines and captures one record. An empty record can only match at the end
# of the input, which confirms that the text was not truncated inside quotes.
RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:[ \t]*+{_LINE_END})*+({_FIELDS}){_LINE_END}"
# A multiline field must end at its closing quote. Otherwise it was opened by a stray quote.
_WELL_FORMED_FIELD = rf'(?>"{QUOTED}"(?=,|\z)|(?:"(?:[^"\n]++|"")*+"|(?!"))[^,\n]*+)'
_CHUNK_LINES = 2048


def is_whole_record(line: Column) -> Column:
    """Check whether a line-based reader would parse an LF-delimited line as one complete record."""
    return ~line.rlike(r"\r(?!\z)") & ~_ends_in_quotes(line)


def join_into_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into ``record`` strings with an increasing ``place``, skipping file headers.

    ``lines_df`` holds each line's ``value``, ``file`` and position (``place``), which is
    consecutive within a split. Raises ``ValueError`` if a file's record boundaries cannot be
    determined because it ends inside quotes or uses bare CR line endings. A stray quote that is
    closed by a later quote raises an error only when the result is evaluated.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    chunks_df = checkpoint(
        lines_df.groupBy("file", F.col("place") - F.col("place") % _CHUNK_LINES)
        .agg(F.min("place").alias("place"), sorted_lines.alias("lines"))
        .selectExpr("file", "place", r"array_join(lines.value, '\n') || '\n' as text")
    )
    boundaries_df = materialize(_find_boundary_chunks(chunks_df))
    if invalid_chunk := boundaries_df.where("fault is not null").first():
        raise ValueError(f"{invalid_chunk.file} {invalid_chunk.fault}")
    heads_df = chunks_df.join(
        boundaries_df.where("owner is not null"), "place"
    ).selectExpr("owner", "struct(place, left(text, head) as text) as head")
    tails_df = heads_df.groupBy(F.col("owner").alias("place")).agg(
        F.expr("array_join(sort_array(collect_list(head)).text, '') as tail")
    )
    aligned_text = F.expr(
        "substring(text, coalesce(head, 0) + 1) || coalesce(tail, '')"
    )
    records = F.posexplode(F.regexp_extract_all(aligned_text, F.lit(RECORD))).alias(
        "number", "record"
    )
    record = F.col("record")
    is_valid = ~record.contains("\n") | record.rlike(
        rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
    )
    return (
        chunks_df.join(boundaries_df, "place", "left")
        .join(materialize(tails_df), "place", "left")
        .select("place", "has_header", records)
        .where("record != '' and (number > 0 or has_header is not true)")
        .where(F.assert_true(is_valid, "a stray quote joins several lines").isNull())
        .select((F.col("place") + F.col("number")).alias("place"), "record")
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(rf"\A(?:{_FIELDS}\r?\n)*+{_FIELDS}\z")


def _find_boundary_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return the few chunks that contain a header, start inside quotes or have a parse error.

    If a chunk starts inside quotes, its first ``head`` characters continue a record that began in
    the ``owner`` chunk.
    """
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), text)
    summaries_df = chunks_df.select(
        "file",
        "place",
        F.length(text).alias("length"),
        text.rlike(r"[^ \t\r\n]").alias("is_filled"),
        text.rlike(r"\A\s*+[^\r\n]*+\r(?!\n)").alias("starts_with_bare_return"),
        _ends_in_quotes(text).cast("int").alias("from_outside"),
        _ends_in_quotes(quote_prefixed).cast("int").alias("from_inside"),
        (
            F.length(F.regexp_substr(quote_prefixed, F.lit(rf"\A{_FIELDS}\r?\n"))) - 1
        ).alias("head"),
    )
    file_window = Window.partitionBy("file").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Each chunk preserves, toggles or sets the quote state. The current state is the last value
    # set, with all subsequent toggles applied.
    toggle_count = F.count_if(F.expr("from_outside > from_inside")).over(file_window)
    last_set_state = F.last(
        F.expr("if(from_outside = from_inside, from_inside + flips, null)"), True
    )
    ends_inside = (
        F.zeroifnull(last_set_state.over(file_window)) + F.col("flips")
    ) % 2 == 1
    record_start_chunk = F.expr(
        "if(not starts_inside or head is not null, place, null)"
    )
    error_conditions = {
        "ends inside quotes": F.col("ends_inside")
        & F.lead("place").over(file_window).isNull(),
        "has no line feed after its header": F.expr(
            "has_header and starts_with_bare_return"
        ),
    }
    return (
        summaries_df.withColumn("flips", toggle_count)
        .withColumn(
            "has_header",
            F.col("is_filled") & (F.count_if("is_filled").over(preceding_window) == 0),
        )
        .withColumn("ends_inside", ends_inside)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            "file",
            "place",
            F.when(
                F.col("starts_inside"), F.max(record_start_chunk).over(preceding_window)
            ).alias("owner"),
            F.expr("if(starts_inside, coalesce(head, length), 0) as head"),
            "has_header",
            first_matching_label(error_conditions).alias("fault"),
        )
        .where("owner is not null or has_header or fault is not null")
    )
