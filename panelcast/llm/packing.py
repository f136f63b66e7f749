"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The search uses only chunk lengths, distributed round-robin into bounded-size shards with similar
length distributions. An island-model genetic algorithm optimizes each shard. Each island is a group
in a Spark stage, and the shuffle between epochs migrates its best packing to the next island.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, utf8_bytes
from panelcast.llm.bin_evolution import Island
from panelcast.llm.columns import with_lookup_value, unpack, unique_column_name
from panelcast.llm.tokens import ID_BYTES, Encoding
from panelcast.llm.workers import prepare_workers
from panelcast.operators.numbering import with_row_index
from panelcast.runtime import materialize, choose_num_partitions

SEQUENCE_TOKENS = 2048

_PACKINGS_SCHEMA = "shard bigint, island int, lengths array<int>, packing array<int>, cost array<double>"


def chunk_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns only ``doc_id``, ``piece``, ``start``, ``length`` and binary ``token_ids``. All but the
    last chunk of a document are full. An empty text yields just the EOS id.
    """
    chunk_bytes = capacity * ID_BYTES

    def encode_chunks(texts: pa.BinaryArray) -> list[list[bytes]]:
        encoded_docs = encoding.encode(texts)
        return [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in encoded_docs
        ]

    return (
        map_batches(
            docs.select("doc_id", "text"),
            "pieces",
            pa.list_(pa.binary()),
            encode_chunks,
            utf8_bytes(),
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * capacity).alias("start"),
            (F.octet_length("token_ids") / ID_BYTES).cast("bigint").alias("length"),
            "token_ids",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, listing the chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        chunks["token_ids"], F.lit(b""), lambda a, b: F.concat(a, b)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


@dataclass(frozen=True)
class GeneticPacker:
    """Bin-packs chunks into sequences of ``capacity`` tokens, aiming for the fewest sequences.

    A shard has at most ``shard_pieces`` chunks. Each of its ``islands`` maintains ``population``
    packings and generates up to ``births`` offspring in each of the ``epochs``. Selection is
    elitist, so no shard does worse than best-fit-decreasing. The RNG is seeded by shard, island
    and epoch, so results are deterministic across task retries and clusters.
    """

    capacity: int = SEQUENCE_TOKENS
    shard_pieces: int = 8192
    islands: int = 4
    population: int = 5
    epochs: int = 3
    births: int = 20
    seed: int = 1234

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

        Chunks are contiguous from offset 0; sequence ids may have gaps. Both columns are null for a
        chunk whose length is null or not between 1 and the capacity.
        """
        row_id_col = unique_column_name(chunks, "row")
        placement_col = unique_column_name(chunks, "place")
        indexed = materialize(
            chunks.withColumn(row_id_col, F.monotonically_increasing_id()), "zstd"
        )
        sizes = indexed.filter(F.col("length").between(1, self.capacity)).select(
            F.col(row_id_col).alias("key"),
            "doc_id",
            "piece",
            F.col("length").cast("int"),
            (self.capacity - F.col("length")).alias("room"),
        )
        ranked = with_row_index(sizes, ["room", "doc_id", "piece", "key"], name="rank")
        full_chunks = ranked.filter("room = 0").select(
            "key", F.col("rank").alias("sequence_id"), F.lit(0).alias("offset")
        )
        placements = full_chunks.unionByName(
            self._place(ranked.filter("room > 0"))
        ).select("key", F.struct("sequence_id", "offset").alias("value"))
        return unpack(
            with_lookup_value(indexed, F.col(row_id_col), placements, placement_col),
            placement_col,
        ).drop(row_id_col)

    def _place(self, partial_chunks: DataFrame) -> DataFrame:
        """Return ``key``, ``sequence_id`` and ``offset`` for chunks shorter than the capacity."""
        num_chunks, first_rank = partial_chunks.agg(F.count("*"), F.min("rank")).first()
        num_shards = max(1, math.ceil(num_chunks / self.shard_pieces))
        shard_chunks = F.sort_array(F.collect_list(F.struct("rank", "length", "key")))
        shards = materialize(
            partial_chunks.groupBy(
                F.pmod("rank", F.lit(num_shards)).alias("shard")
            ).agg(
                shard_chunks["length"].alias("lengths"),
                shard_chunks["key"].alias("keys"),
            )
        )
        sequence_id = (
            F.col("packing").cast("bigint") * num_shards
            + F.col("shard")
            + (first_rank or 0)
        )
        cumulative_length = F.sum("lengths").over(
            Window.partitionBy("shard", "packing").orderBy("place")
        )
        return (
            self.best_packings(shards.drop("keys"), num_shards)
            .join(shards, "shard")
            .select(
                "shard",
                F.posexplode(F.arrays_zip("keys", "lengths", "packing")).alias(
                    "place", "piece"
                ),
            )
            .select("shard", "place", "piece.*")
            .select(
                F.col("keys").alias("key"),
                sequence_id.alias("sequence_id"),
                (cumulative_length - F.col("lengths")).alias("offset"),
            )
        )

    def best_packings(self, shards: DataFrame, num_shards: int) -> DataFrame:
        """Return, per ``shard``, the lowest-cost ``packing`` of its ``lengths`` across all islands."""
        prepare_workers(shards.sparkSession)
        genes_per_island = self.population * self.shard_pieces
        num_partitions = choose_num_partitions(
            shards.sparkSession,
            num_shards * self.islands * genes_per_island,
            genes_per_island,
        )
        packings = shards.withColumn(
            "island", F.explode(F.lit(list(range(self.islands))))
        )
        for epoch in range(self.epochs):
            islands = packings.repartition(num_partitions, "shard", "island").groupBy(
                "shard", "island"
            )
            packings = islands.applyInArrow(self._breeder(epoch), _PACKINGS_SCHEMA)
        best_packing = F.min_by("packing", F.struct("cost", "packing"))
        return packings.groupBy("shard").agg(best_packing.alias("packing"))

    def _breeder(self, epoch: int):
        return lambda table: self.breed(table, epoch)

    def breed(self, table: pa.Table, epoch: int) -> pa.Table:
        """Run one island's epoch; emit its best packing for the next island, then its survivors."""
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([self.seed, shard, island_id, epoch])
        island = Island(lengths, self.capacity, rng)
        if epoch == 0:
            parents = island.founders(self.population)
        else:
            parents = sorted(
                (row.values.to_numpy() for row in table["packing"]), key=bytes
            )
        survivors = island.evolve(parents, self.population, self.births)
        next_population = survivors if epoch + 1 < self.epochs else []
        packings = [survivors[0], *next_population]
        return pa.table(
            {
                "shard": [shard] * len(packings),
                "island": np.array(
                    [(island_id + 1) % self.islands]
                    + [island_id] * len(next_population),
                    np.int32,
                ),
                "lengths": [lengths] * len(packings),
                "packing": packings,
                "cost": [
                    np.array(island.cost(packing), np.float64) for packing in packings
                ],
            }
        )
