"""Collapse identical invoices into one representative row, since they score the same against any other invoice."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.operators.blocks import Blocks, add_column_suffix
from billsift.operators.frames import aggregate_by, with_group_aggregates
from billsift.operators.numbering import with_group_row_numbers
from billsift.session import materialize

# Collapsing costs more than it saves unless some invoice has more copies than this.
FOLD_ABOVE_ROWS = 2_000


class Copies:
    """Match fields collapsed into `groups` of rows that differ only in `id`. Each group is keyed by its lowest id."""

    def __init__(self, fields: DataFrame):
        self._fields = fields
        self._compared = [column for column in fields.columns if column != "id"]

    @classmethod
    def if_many(cls, fields: DataFrame, blocks: Blocks) -> "Copies | None":
        """Return the collapsed fields if any group exceeds `FOLD_ABOVE_ROWS`, otherwise None.

        Copies always share a block, so the group sizes need not be computed when all blocks are small.
        """
        if blocks.workload.largest_block <= FOLD_ABOVE_ROWS:
            return None
        group_sizes = aggregate_by(
            fields,
            [f"xxhash64({', '.join(fields.drop('id').columns)})"],
            "count(*) AS n",
        )
        return (
            None
            if group_sizes.filter(f"n > {FOLD_ABOVE_ROWS}").isEmpty()
            else cls(fields)
        )

    @cached_property
    def groups(self) -> DataFrame:
        return materialize(
            aggregate_by(
                self._fields, self._compared, "min(id) AS id", "count(*) AS copies"
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        """Mapping from each row's id (`member`) to its group's `id`."""
        df = self._fields.withColumnRenamed("id", "member")
        return materialize(
            with_group_aggregates(df, self._compared, "min(member) AS id").select(
                "member", "id"
            )
        )

    def mirrored(self) -> DataFrame:
        """Pair each group of two or more rows with itself, as input for `with_scores`."""
        pair_columns = (
            f"{column} AS {column}{suffix}"
            for column in self.groups.columns
            for suffix in ("_a", "_b")
        )
        return self.groups.filter("copies > 1").selectExpr(*pair_columns)

    def pick(self, links: DataFrame) -> DataFrame:
        """Replace each link's group ids with the member ids of its `nth` pair (zero-based)."""
        ranked = with_group_row_numbers(
            self.members, ["id", "member"], {"place": ["id"]}
        )
        for suffix in ("_a", "_b"):
            links = links.join(
                add_column_suffix(self.groups.select("id", "copies"), suffix),
                f"id{suffix}",
            )
        # Intra-group pairs are enumerated cyclically: every member at offset 1, then at offset 2, and so on.
        pairs = links.selectExpr(
            "*",
            "nth % copies_a + 1 AS place_a",
            "(IF(id_a = id_b, place_a, 0) + nth DIV copies_a) % copies_b + 1 AS place_b",
        )
        for suffix in ("_a", "_b"):
            pairs = pairs.join(
                add_column_suffix(ranked, suffix), [f"id{suffix}", f"place{suffix}"]
            )
        return pairs.withColumns(
            {
                "id_a": F.least("member_a", "member_b"),
                "id_b": F.greatest("member_a", "member_b"),
            }
        )

    def unfold(self, links: DataFrame, column: str) -> DataFrame:
        """Expand each link to one row per member of the group in `column`, replacing the group id with the member's."""
        keyed = links.selectExpr(
            "xxhash64(*) AS id", f"struct({column} AS id) AS block", "struct(*) AS link"
        )
        pairs = Blocks(
            materialize(keyed),
            self.members.selectExpr("member AS id", "struct(id) AS block"),
        ).pairs()
        return (
            pairs.selectExpr("link_a.*", "id_b AS member")
            .withColumn(column, F.col("member"))
            .drop("member")
        )
