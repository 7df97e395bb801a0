"""Tree serialisation: a table with one row for each tree's top levels (the trunk) and one per subtree below them."""

from __future__ import annotations

import pyarrow as pa

from faultline.functions.gini import TreeFragment

# Sentinel ``anchor`` value for trunk rows. Subtree rows use the path of their root node.
TRUNK = 0

FRAGMENT_SCHEMA = """tree bigint, anchor bigint,
    split_path array<bigint>, feature array<bigint>, threshold array<double>, gain array<double>,
    leaf_path array<bigint>, label array<bigint>, weight array<bigint>"""


def fragment_table(tree_id: int, anchor: int, fragment: TreeFragment) -> pa.Table:
    """Convert a fragment to a single-row Arrow table matching `FRAGMENT_SCHEMA`."""
    arrays = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in fragment._asdict().items()
    }
    return pa.table({"tree": [tree_id], "anchor": [anchor], **arrays})


def merge_fragments(table: pa.Table) -> TreeFragment:
    """Concatenate the rows of one tree into a single fragment."""
    return TreeFragment(
        *(
            table[name].combine_chunks().flatten().to_numpy()
            for name in TreeFragment._fields
        )
    )


def fragments_by_tree(table: pa.Table) -> dict[int, TreeFragment]:
    """Group rows by tree ID and merge each group into a single fragment."""
    tree_ids = table["tree"].to_numpy()
    return {
        tree_id: merge_fragments(table.filter(tree_ids == tree_id))
        for tree_id in sorted(set(tree_ids.tolist()))
    }
