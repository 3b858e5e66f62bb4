"""Match URL captures against blocklists and allowlists as of their fetch time.

A list is a changelog of timestamped entries:

``pattern``
    A domain, which also matches its subdomains, with an optional path, which also matches subpaths.
``action``
    ``block``, ``allow``, or ``remove`` to delist the pattern.
``category``
    The reason for the listing.
``listed_at``, ``expires_at``
    The entry is valid from ``listed_at`` (inclusive) until ``expires_at`` or the pattern's next
    entry (exclusive). Null means unbounded.

Each pattern's captures and entries form one range-partitioned timeline to handle skew: a host with
a third of all captures is spread over many tasks and is never cross-joined with its full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blobs import join_lookup
from orderloom.llm.execution import stage
from orderloom.llm.spans import let
from orderloom.operators.joins import filter_by_batch_keys
from orderloom.operators.ordered import OrderedRows, as_of_join

# In descending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")
# Optional scheme and user, then the host as group 1, an optional port, and the path as group 2.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to ``pattern``, ``action``, ``category``, ``valid_from``, ``valid_to``.

    Patterns are normalized, and a pattern's intervals never overlap. Entries are deduplicated, and
    those without a host or a known action are ignored.
    """
    action = F.lower(F.trim("action"))
    ranked_entry = F.struct(
        F.array_position(F.lit(list(ACTIONS)), action).alias("rank"),
        action.alias("action"),
        "expires_at",
        "category",
    )
    labels, segments = _split_url(F.col("pattern"))
    changes = (
        entries.where(action.isin(*ACTIONS) & (F.size(labels) > 0))
        .withColumns(
            {
                "pattern": _format_pattern(labels, segments),
                "valid_from": F.col("listed_at"),
            }
        )
        .groupBy("pattern", "valid_from")
        .agg(F.min(ranked_entry).alias("entry"))
    )
    history = OrderedRows.of(changes, ["pattern"], ["valid_from"])
    return (
        history.first_after(replaced_at=F.col("valid_from"))
        .rows.select(
            "pattern",
            "entry.action",
            "entry.category",
            "valid_from",
            F.least("replaced_at", "entry.expires_at").alias("valid_to"),
        )
        .where("action != 'remove' and coalesce(valid_from < valid_to, true)")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``listing`` and ``blocked`` columns based on each capture's ``url`` and ``fetched_at``.

    ``listing`` is the validity interval of the most specific pattern active at fetch time: longest
    domain first, then longest path. If nothing matches, or the URL or fetch time is null, it is
    null and the capture is not blocked. Host matching is case-insensitive; scheme, user, port,
    query and fragment are ignored. All rows, including duplicates, and all other columns are
    preserved. Existing ``listing`` and ``blocked`` columns are replaced.
    """
    intervals = stage(build_validity_intervals(entries))
    capture_key = F.struct("url", "fetched_at")
    candidates = (
        captures.select("url", "fetched_at")
        .dropna()
        .withColumn("pattern", F.explode(_candidate_patterns(F.col("url"), intervals)))
    )
    matches = stage(filter_by_batch_keys(candidates, intervals, ["pattern"]).distinct())
    specificity = F.array(*map(F.size, _split_url(F.col("pattern"))))
    listings = (
        as_of_join(matches, intervals, "pattern", "fetched_at", "valid_from", "listing")
        .where("listing is not null and coalesce(fetched_at < listing.valid_to, true)")
        .groupBy(capture_key.alias("capture"))
        .agg(F.max_by(F.struct("pattern", "listing.*"), specificity).alias("listing"))
    )
    joined = join_lookup(captures, capture_key, stage(listings), "listing")
    return joined.withColumn("blocked", F.col("listing.action").eqNullSafe("block"))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(url: Column, intervals: DataFrame) -> Column:
    """Generate all patterns that would match a URL, up to the list's maximum domain and path depth."""
    depths = (
        F.coalesce(F.max(F.size(part)), F.lit(0))
        for part in _split_url(F.col("pattern"))
    )
    max_labels, max_segments = intervals.agg(*depths).first()

    def build_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]
        domain_depths = F.sequence(F.lit(0), F.least(F.size(labels), F.lit(max_labels)))
        path_depths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )
        return F.flatten(
            F.transform(
                F.array_remove(domain_depths, 0),
                lambda num_labels: F.transform(
                    path_depths,
                    lambda num_segments: _format_pattern(
                        F.slice(labels, -num_labels, num_labels),
                        F.slice(segments, 1, num_segments),
                    ),
                ),
            )
        )

    return let(F.array(*_split_url(url)), build_patterns)
