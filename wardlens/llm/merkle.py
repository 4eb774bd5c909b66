"""Document fingerprinting with Merkle trees (Merkle, 1987), using only DataFrame functions.

The root hashes the sections, each section its paragraphs, and each paragraph its sentences. A paragraph
is a line plus its trailing line breaks. A section ends at a blank line, before a Markdown heading, or
after a paragraph whose hash is below a threshold, which keeps sections short in unstructured text.
Every character belongs to exactly one leaf, so two texts are equal if and only if their roots match.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.expressions import (
    split_after,
    let,
    find_matches,
    total,
    with_computed_columns,
)
from wardlens.llm.frames import PassthroughFrame

PARAGRAPH = r"[^\n]+[\r\n]*|\n+"
SENTENCE = r"[^.!?]+[.!?]*\s*|[.!?]+\s*"
HEADING = r"\A#{1,6} "
# On average, one in eight paragraph hashes sorts below this threshold.
_SECTION_BOUNDARY_THRESHOLD = "2"


def _node_hash(level: str, content: Column) -> Column:
    """Hash a node, prefixing its level for domain separation so that a leaf cannot collide with an internal node."""
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)


def _build_paragraph_node(text: Column) -> Column:
    def build_node(sentence_hashes: Column) -> Column:
        paragraph_hash = _node_hash("paragraph", sentence_hashes).alias("hash")
        return F.struct(
            paragraph_hash,
            F.length(text).cast("long").alias("length"),
            sentence_hashes.alias("sentences"),
        )

    return let(
        F.transform(
            find_matches(text, SENTENCE),
            lambda sentence: _node_hash("sentence", sentence),
        ),
        build_node,
    )


def _build_section_node(paragraphs: Column) -> Column:
    section_hash = _node_hash("section", paragraphs["hash"]).alias("hash")
    return F.struct(
        section_hash,
        total(paragraphs["length"]).alias("length"),
        paragraphs.alias("paragraphs"),
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: a ``root`` and ``sections`` of ``paragraphs``, with hashes and lengths."""

    def build_sections(paragraph_texts: Column) -> Column:
        def group_into_sections(paragraphs: Column) -> Column:
            def is_section_end(index: Column) -> Column:
                at_blank_line = paragraph_texts[index].endswith(
                    "\n\n"
                ) | paragraph_texts[index].endswith("\n\r\n")
                at_hash_boundary = (
                    paragraphs[index]["hash"] < _SECTION_BOUNDARY_THRESHOLD
                )
                return (
                    at_hash_boundary
                    | at_blank_line
                    | F.left(F.get(paragraph_texts, index + 1), F.lit(7)).rlike(HEADING)
                )

            return F.transform(
                split_after(paragraphs, is_section_end), _build_section_node
            )

        return let(
            F.transform(paragraph_texts, _build_paragraph_node), group_into_sections
        )

    return let(
        let(find_matches(text, PARAGRAPH), build_sections),
        lambda sections: F.struct(
            _node_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each document's Merkle ``tree``, and its root hash as ``fingerprint``.

    A null text is treated as empty, so its tree has no sections. Texts are never truncated. Rows are
    processed independently, so null ids, duplicate ids and duplicate rows pass through. Empty input
    produces empty output.
    """
    passthrough = PassthroughFrame(docs, "text")
    trees = with_computed_columns(passthrough.rows, tree=merkle_tree("text"))
    return passthrough.restore(
        trees.withColumn("fingerprint", F.col("tree.root")), "fingerprint", "tree"
    )


def _distinct_nodes(tree: Column) -> Column:
    def flatten_hashes(paragraphs: Column) -> Column:
        root_and_section_hashes = F.concat(
            F.array(tree["root"]), tree["sections"]["hash"]
        )
        return F.concat(
            root_and_section_hashes,
            paragraphs["hash"],
            F.flatten(paragraphs["sentences"]),
        )

    return F.array_distinct(
        let(F.flatten(tree["sections"]["paragraphs"]), flatten_hashes)
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two precomputed trees' node hashes. Only identical texts score 1."""

    def compute_dice(pair: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(pair[0], pair[1]))
            / (F.size(pair[0]) + F.size(pair[1]))
        )

    node_sets = F.array(_distinct_nodes(left), _distinct_nodes(right))
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        let(node_sets, compute_dice)
    )


def edit_bounds(old: Column, new: Column) -> Column:
    """Return the shortest paragraph range covering all edits between two precomputed trees, or null if they match.

    The range runs from ``start`` to ``old_end`` in the old text and to ``new_end`` in the new one, in code points
    with exclusive ends. Ties resolve to the last such range. Unlike ``locate_edits``, this needs no shuffle.
    """
    sections = old["sections"], new["sections"]
    lengths = [total(side["length"]) for side in sections]

    def build_bounds(affixes: Column) -> Column:
        start = affixes[0]
        unchanged_length = F.least(affixes[0] + affixes[1], *lengths)
        old_end, new_end = (start + length - unchanged_length for length in lengths)
        return F.struct(
            start.alias("start"), old_end.alias("old_end"), new_end.alias("new_end")
        )

    affix_lengths = F.array(
        _common_affix_length(sections, lambda nodes: nodes),
        _common_affix_length(sections, F.reverse),
    )
    return F.when(old["root"] != new["root"], let(affix_lengths, build_bounds))


def _common_affix_length(
    sections: Sequence[Column], order_nodes: Callable[[Column], Column]
) -> Column:
    """Return the total length of the leading or trailing paragraphs that two trees share.

    Descends only into the first pair of mismatched sections.
    """

    def compute_prefix_length(
        nodes: Iterable[Column], on_mismatch: Callable[[Iterable[Column]], Column]
    ) -> Column:
        def sum_matching_lengths(sides: Column) -> Column:
            def sum_lengths_up_to(index: Column) -> Column:
                matched_length = total(F.slice(sides[0]["length"], 1, index))
                return F.zeroifnull(matched_length) + on_mismatch(
                    F.get(sides[side], index) for side in range(2)
                )

            hash_matches = F.zip_with(
                sides[0]["hash"],
                sides[1]["hash"],
                lambda left, right: left.eqNullSafe(right),
            )
            return let(
                F.array_position(F.array_append(hash_matches, False), False).cast("int")
                - 1,
                sum_lengths_up_to,
            )

        return let(F.array(*map(order_nodes, nodes)), sum_matching_lengths)

    def compute_paragraph_prefix_length(
        mismatched_sections: Iterable[Column],
    ) -> Column:
        return compute_prefix_length(
            (section["paragraphs"] for section in mismatched_sections),
            lambda _: F.lit(0),
        )

    return compute_prefix_length(sections, compute_paragraph_prefix_length)


def locate_edits(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Find the paragraphs that differ between the trees in ``old_col`` and ``new_col``.

    Returns ``doc_id``, ``side`` (``old`` or ``new``), and the range ``[start, end)`` in code points of that
    side's text. Trees with matching roots are skipped, and only changed sections are expanded.
    Moved paragraphs are reported on both sides. Duplicate rows are reported once.
    """
    trees = versions.select(
        "doc_id", F.col(old_col).alias("old"), F.col(new_col).alias("new")
    )
    pair_key = F.struct(
        "doc_id", F.col("old.root").alias("old"), F.col("new.root").alias("new")
    )
    changed_pairs = trees.filter(F.col("old.root") != F.col("new.root")).withColumn(
        "pair", pair_key
    )
    sections_by_side = F.create_map(
        F.lit("old"), F.col("old.sections"), F.lit("new"), F.col("new.sections")
    )
    roots = changed_pairs.dropDuplicates(["pair"]).select(
        "pair",
        F.lit(0).alias("start"),
        F.explode(sections_by_side).alias("side", "sections"),
    )
    sections = _find_changed_nodes(_explode_children(roots, "sections"))
    paragraphs = _find_changed_nodes(_explode_children(sections, "node.paragraphs"))
    end = F.col("start") + F.col("node.length")
    return paragraphs.select("pair.doc_id", "side", "start", end.alias("end"))


def _explode_children(parents: DataFrame, children_col: str) -> DataFrame:
    """Return one row per child ``node``, with its start offset."""
    children = parents.select(
        "pair", "side", "start", F.posexplode(children_col).alias("place", "node")
    )
    cumulative_length = F.sum("node.length").over(
        Window.partitionBy("pair", "side", "start").orderBy("place")
    )
    return children.withColumn(
        "start", F.col("start") + cumulative_length - F.col("node.length")
    )


def _find_changed_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that have no match on the other side, or whose rank among the matched nodes has changed."""
    occurrence = F.row_number().over(
        Window.partitionBy("pair", "side", "node.hash").orderBy("start")
    )
    match_window = Window.partitionBy("pair", "node.hash", "occurrence")
    rank = F.count_if("twinned").over(
        Window.partitionBy("pair", "side").orderBy("start")
    )
    return (
        nodes.withColumn("occurrence", occurrence)
        .withColumn("twinned", F.count("*").over(match_window) == 2)
        .withColumn("rank", rank)
        .withColumn(
            "moved",
            F.min("rank").over(match_window) != F.max("rank").over(match_window),
        )
        .filter(~F.col("twinned") | F.col("moved"))
    )
