"""Compute SimHash signatures, split into blocks for pigeonhole matching, using only DataFrame operations.

Each signature position is the sign of a sum of votes: every feature hashes to +1 or -1 at that position (Charikar,
2002). Two signatures that differ in fewer positions than they have blocks must agree on at least one whole block.

With a dense projection, changing a tenth of the features would flip a seventh of the signs, evenly spread, and no
block wide enough to be a join key would stay intact. The projection is therefore sparse (Li, Hastie and Church,
2006): a hash selects the blocks in which a feature votes, so a changed feature affects only those few blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block's counts are packed into two longs of fifteen 4-bit counters each. The lowest counter holds the number of
# voting features, and the other 29 hold their positive votes.
_COUNTER_ONES = 0x111_1111_1111_1111
_VOTERS_MASK = 0xF

# A feature votes in a block if its pseudorandom draw is below a threshold. The draw is one hash of the feature XOR
# another shifted by the block index. Such draws are pairwise independent and avoid arithmetic, which Spark would
# check for overflow.
_BLOCKS_PER_HASH = 32
_DRAW_BITS = 32

# Adjacent blocks are aggregated together as a lane. A feature votes in few blocks, so it is filtered out of most
# lanes. A lane is identified by its first block, and its width must divide `_BLOCKS_PER_HASH`.
_BLOCKS_PER_LANE = 8


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for a signature of `blocks` blocks of 29 signs, with an average of `voters` features per block.

    A block with fewer than `quorum` voting features is not selective enough to be a join key. More blocks improve
    recall. Higher `voters` and `quorum` separate rows that share only common features, which larger corpora require.
    """

    blocks: int = 28
    voters: float = 2.0
    quorum: int = 2

    def __post_init__(self) -> None:
        if self.blocks < 1 or not 1 <= self.quorum <= self.voters <= 6:
            raise ValueError(
                f"{self} needs a block or more, and 1 <= quorum <= voters <= 6"
            )

    def sign(self, df: DataFrame, features_col: str) -> DataFrame:
        """Return one row per input row and `block`, with the block's `signs` replacing `features_col`.

        Input rows must be distinct, and `features_col` must hold distinct 64-bit hashes. Each sign takes two bits to
        represent ties. Blocks below the quorum are dropped. No shuffle is needed if the input is already partitioned
        by one of its columns.
        """
        key_cols = df.drop(features_col).columns
        counted_df = df.withColumn("n_features", F.size(features_col))
        mask_cols = [f"mask_{i}" for i in range(0, self.blocks, _BLOCKS_PER_HASH)]
        features_df = counted_df.select(
            *key_cols, "n_features", F.explode_outer(features_col).alias("feature")
        ).selectExpr(
            *key_cols,
            f"least(n_features, {self.quorum}) AS quorum",
            f"bigint({self.voters * 2**_DRAW_BITS}D) div greatest(n_features, 1) AS admitted",
            "feature",
            "xxhash64(feature) AS ticket",
            *(
                f"xxhash64(feature, {i}) AS {mask_col}"
                for i, mask_col in enumerate(mask_cols)
            ),
        )
        mask_expr = mask_cols[0]
        for i, next_mask_col in enumerate(mask_cols[1:], 1):
            mask_expr = (
                f"if(lane < {i * _BLOCKS_PER_HASH}, {mask_expr}, {next_mask_col})"
            )
        shifted_mask_expr = f"shiftleft({mask_expr}, lane & {_BLOCKS_PER_HASH - 1})"
        hash_exprs = (
            f"ticket ^ shiftleft({shifted_mask_expr}, {shift})"
            for shift in range(_BLOCKS_PER_LANE)
        )
        draw_exprs = [
            f"shiftrightunsigned({hash_expr}, {64 - _DRAW_BITS})"
            for hash_expr in hash_exprs
        ]
        lanes_df = features_df.withColumn(
            "lane", F.explode(F.lit(list(range(0, self.blocks, _BLOCKS_PER_LANE))))
        )
        votes_df = lanes_df.filter(
            " OR ".join(f"{draw} < admitted" for draw in draw_exprs)
        ).withColumns(
            {
                "low": F.expr(f"nvl(feature, 0) & {_COUNTER_ONES}L | 1"),
                "high": F.expr(f"shiftright(nvl(feature, 0), 1) & {_COUNTER_ONES}L"),
            }
        )

        def sum_votes(col_name: str) -> Column:
            sums = ", ".join(
                f"sum({col_name}) FILTER (WHERE {draw} < admitted)"
                for draw in draw_exprs
            )
            return F.expr(f"array({sums}) AS {col_name}")

        vote_counts_df = votes_df.groupBy(*key_cols, "quorum", "lane").agg(
            sum_votes("low"), sum_votes("high")
        )
        blocks_df = vote_counts_df.select(
            *key_cols,
            "quorum",
            "lane",
            "high",
            F.posexplode_outer("low").alias("place", "low"),
        )
        valid_blocks_df = blocks_df.filter(
            f"low & {_VOTERS_MASK} >= quorum AND lane + place < {self.blocks}"
        )
        signs = _majority_bits(F.col("low"), F.get("high", "place"))
        return valid_blocks_df.select(
            *key_cols, F.expr("lane + place AS block"), signs.alias("signs")
        )


def _majority_bits(low: Column, high: Column) -> Column:
    """Encode all packed counters in parallel as two bits each: one for a positive majority, one for at least a tie.

    Adding 7 - n to a counter sets its top bit if and only if the counter exceeds n.
    """
    n_voters = low.bitwiseAND(_VOTERS_MASK)

    def exceeds(counters: Column, threshold: Column) -> Column:
        return (counters + (7 - threshold) * _COUNTER_ONES).bitwiseAND(
            8 * _COUNTER_ONES
        )

    def encode_signs(counters: Column) -> Column:
        majority = exceeds(counters, F.shiftright(n_voters, 1))
        at_least_tie = exceeds(counters, F.shiftright(n_voters - 1, 1))
        return majority.bitwiseOR(F.shiftright(at_least_tie, 1))

    return encode_signs(low).bitwiseOR(F.shiftright(encode_signs(high), 2))
