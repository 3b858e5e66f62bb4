"""Assign documents to shards of roughly equal byte size using a fixed number of virtual slots.

A document's slot is derived from a hash and is never stored. A small, versioned map assigns slots
to shards. Rebalancing, including changing the shard count, updates that map and moves few slots, so
most documents keep their shard. Only bytes per slot are aggregated; texts are not shuffled.

Identical texts share a slot, so per-shard processing sees all duplicates. Duplicates that would
overfill a shard on their own are salted by id across all slots. The map lists these skewed texts;
there are always fewer of them than shards.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.execution import stage
from orderloom.operators.frames import integer_array, status_frame
from orderloom.operators.ordered import OrderedRows
from orderloom.storage.store import Table, TableStore

VIRTUAL_SLOTS = 4096
# Allowed size difference between the largest and smallest shard, relative to the mean.
TOLERANCE = 0.01
SLOT_MAPS = Table("corpus", "slot_maps", key=("version",))
_MAP_SCHEMA = (
    "version: int, shards: int, shard_of: array<int>, spread_texts: array<bigint>"
)
_ID_BYTES = 8


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 ``text`` (0 if null) plus 8 for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ID_BYTES


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, with the hashes of the skewed texts to salt."""

    version: int
    shards: int
    shard_of: list[int]
    spread_texts: list[int]

    @classmethod
    def load(cls, store: TableStore, version: int | None = None) -> "SlotMap | None":
        """Load a stored version, by default the latest. Return None if it does not exist."""
        maps_df = store.find(SLOT_MAPS)
        if maps_df is None:
            return None
        matching_df = (
            maps_df if version is None else maps_df.where(F.col("version") == version)
        )
        row = matching_df.orderBy(F.desc("version")).first()
        return row and cls(**row.asDict())

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to existing or new rows of ``doc_id`` and ``text``.

        Null texts are treated as equal, and a null id is valid. All rows are preserved, and rows
        with the same id and text share a slot. Only the two output columns are overwritten.
        """
        slot = _assign_slot(F.xxhash64("text"), self.spread_texts, len(self.shard_of))
        slotted_df = docs.withColumn("virtual_slot", slot)
        return slotted_df.withColumn(
            "shard", integer_array(self.shard_of)[F.col("virtual_slot")]
        )

    def manifest(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``virtual_slot``.

        ``position`` is the zero-based row number within a shard, ordered by slot and id and computed
        across multiple tasks per shard. A null text has the same checksum as an empty string.
        """
        manifest_df = self.assign(docs).select(
            "doc_id",
            record_size().alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            "shard",
            "virtual_slot",
        )
        sort_columns = ["virtual_slot", "doc_id", "text_crc32", "size"]
        ordered_rows = OrderedRows.of(stage(manifest_df), ["shard"], sort_columns)
        return ordered_rows.sum_before(position=F.lit(1)).rows

    def write(self, docs: DataFrame, output_dir: str) -> None:
        """Write the documents to a new directory as Parquet, partitioned by ``shard``."""
        self.assign(docs).hint("rebalance", "shard").write.parquet(
            output_dir, partitionBy="shard"
        )


def rebalance(
    docs: DataFrame,
    store: TableStore,
    shards: int,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Rebalance the stored map, or a new one with ``slots`` slots, over all ``docs`` and return it.

    A changed map is saved as the next version, and earlier versions are retained. An unchanged map
    is not saved again. Slots without documents, as with empty input, are assigned round-robin.
    """
    current_map = SlotMap.load(store) or SlotMap(0, 0, [shards] * slots, [])
    slots = len(current_map.shard_of)
    if not 1 <= shards <= slots:
        raise ValueError(f"{slots} slots cannot be dealt to {shards} shards")
    doc_sizes_df = stage(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), record_size().alias("size")
        )
    )
    total_bytes = doc_sizes_df.agg(F.sum("size")).first()[0] or 0
    text_stats_df = doc_sizes_df.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    skewed_df = text_stats_df.where(
        (F.col("size") > total_bytes // shards) & (F.col("n") > 1)
    )
    skewed_hashes = sorted(row.text_hash for row in skewed_df.collect())
    bytes_by_slot = dict(
        doc_sizes_df.groupBy(_assign_slot(F.col("text_hash"), skewed_hashes, slots))
        .sum("size")
        .collect()
    )
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    slot_to_shard = rebalance_slots(current_map.shard_of, slot_bytes, shards, tolerance)
    if (
        SlotMap(current_map.version, shards, slot_to_shard, skewed_hashes)
        == current_map
    ):
        return current_map
    updated_map = SlotMap(current_map.version + 1, shards, slot_to_shard, skewed_hashes)
    store.append(
        SLOT_MAPS, status_frame(store.spark, [asdict(updated_map)], _MAP_SCHEMA)
    )
    return updated_map


def rebalance_slots(
    slot_to_shard: list[int], slot_bytes: list[int], shards: int, tolerance: float
) -> list[int]:
    """Reassign slots from removed shards, largest first, then move slots to the smallest shard."""
    slot_to_shard, loads = list(slot_to_shard), [0] * shards
    slots_by_shard = [set() for _ in range(shards)]

    def assign_to_shard(slot: int, shard: int) -> None:
        slot_to_shard[slot] = shard
        loads[shard] += slot_bytes[slot]
        slots_by_shard[shard].add(slot)

    assignment_order = sorted(
        range(len(slot_bytes)),
        key=lambda slot: (slot_to_shard[slot] >= shards, -slot_bytes[slot]),
    )
    for slot in assignment_order:
        if slot_to_shard[slot] < shards:
            assign_to_shard(slot, slot_to_shard[slot])
        else:
            assign_to_shard(
                slot, loads.index(min(loads)) if slot_bytes[slot] else slot % shards
            )

    def find_slot_to_move(target_shard: int) -> int | None:
        """Return the slot that best balances ``target_shard`` with the largest eligible shard."""
        for source_shard in sorted(range(shards), key=lambda shard: -loads[shard]):
            gap = loads[source_shard] - loads[target_shard]
            if gap <= tolerance * sum(loads) / shards:
                break
            if movable_slots := [
                slot
                for slot in slots_by_shard[source_shard]
                if 0 < slot_bytes[slot] < gap
            ]:
                return min(
                    movable_slots,
                    key=lambda slot: (abs(2 * slot_bytes[slot] - gap), slot),
                )
        return None

    while (
        slot := find_slot_to_move(target_shard := loads.index(min(loads)))
    ) is not None:
        loads[slot_to_shard[slot]] -= slot_bytes[slot]
        slots_by_shard[slot_to_shard[slot]].remove(slot)
        assign_to_shard(slot, target_shard)
    return slot_to_shard


def _assign_slot(text_hash: Column, skewed_hashes: list[int], slots: int) -> Column:
    salt = F.when(text_hash.isin(skewed_hashes), F.col("doc_id").cast("string"))
    return F.pmod(F.xxhash64(text_hash, salt), F.lit(slots)).cast("int")
