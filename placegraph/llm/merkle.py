"""Document fingerprints as Merkle trees, built from SQL functions alone.

A text is cut into sections, these into paragraphs, and these into sentences; no character is left
out. Every node has a `hash`, a `size` in code points and, above the sentences, its `children`.
Equal roots mean equal texts, and two versions differ only below the nodes whose hashes differ.

A paragraph ends with a line break. A section ends with a blank line, or with a paragraph whose hash
begins with 0 or 1. Cuts thus depend on nearby content only, and an edit leaves distant ones alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from placegraph.llm.corpus import doc_id, let, sanitized_text

_LEVELS = ("section", "paragraph", "sentence")


def merkle_tree(text: Column) -> Column:
    """The root node of a text. A null text has the tree of the empty one."""
    paragraphs = transform(
        split(coalesce(text, lit("")), r"(?<=\n)(?!\z)"), _paragraph_node
    )
    return _branch_node("document", let(paragraphs, _section_nodes))


def tree_similarity(tree: Column, other: Column) -> Column:
    """From 0 to 1: the length of the sentences that two trees share, over that of all they have.

    Each distinct sentence counts once, wherever it stands. Equal roots give 1 without a look at
    the leaves, also for two empty texts.
    """

    def share(both: Column) -> Column:
        left, right = both[0], both[1]
        return _total_length(array_intersect(left, right)) / _total_length(
            array_union(left, right)
        )

    differing = let(array(_sentence_keys(tree), _sentence_keys(other)), share)
    return when(tree["hash"] == other["hash"], 1.0).otherwise(differing)


def fingerprints(documents: DataFrame) -> DataFrame:
    """The `doc_id` and `tree` of every row. `tree.hash` is the fingerprint of the whole text."""
    return documents.select(doc_id(), merkle_tree(sanitized_text()).alias("tree"))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The sentences by which two results of `fingerprints` differ, document by document.

    Both trees are descended together, and a branch is dropped as soon as the other side has one
    with its hash, so moved passages are no edits. A document on one side only differs in all its
    sentences. Rows with the same id, or both without one, are versions of one document, and
    repeated rows count once.

    Returns `doc_id`; `change`, which is "removed" from the text before or "added" to the text
    after; the `path` of child numbers from the root; and `start` and exclusive `end` in that text.
    """
    sides = (
        trees.select("doc_id", lit(change).alias("change"), col("tree").alias("node"))
        for trees, change in ((before, "removed"), (after, "added"))
    )
    top = {
        "root": col("node.hash"),
        "path": array().cast("array<int>"),
        "start": lit(0),
    }
    nodes = (
        DataFrame.union(*sides)
        .withColumns(top)
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "change", "root"])
    )
    version = ["doc_id", "change", "root"]
    siblings = Window.partitionBy(*version, "path").orderBy("number")
    for _ in _LEVELS:
        child = posexplode("node.children").alias("number", "node")
        start = col("start") + F.sum("node.size").over(siblings) - col("node.size")
        nodes = (
            _unmatched_nodes(nodes)
            .select(*version, "path", "start", child)
            .withColumns({"start": start, "path": array_append("path", col("number"))})
        )
    end = (col("start") + col("node.size")).alias("end")
    sentences = _unmatched_nodes(nodes).filter(col("node.size") > 0)
    return sentences.select("doc_id", "change", "path", "start", end)


def _unmatched_nodes(nodes: DataFrame) -> DataFrame:
    twins = Window.partitionBy("doc_id", "node.hash")
    alone = F.min("change").over(twins) == F.max("change").over(twins)
    return nodes.withColumn("alone", alone).filter("alone").drop("alone")


def _hash_node(level: str, content: Column) -> Column:
    """The level is hashed along, so that no text can pose as a list of hashes."""
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _branch_node(level: str, children: Column) -> Column:
    def node(nodes: Column) -> Column:
        size = aggregate(nodes["size"], lit(0), lambda total, part: total + part)
        hashes = array_join(nodes["hash"], "")
        return struct(
            _hash_node(level, hashes), size.alias("size"), nodes.alias("children")
        )

    return let(children, node)


def _paragraph_node(text: Column) -> Column:
    sentences = transform(
        split(text, r"(?<=[.!?] )(?!\z)"),
        lambda sentence: struct(
            _hash_node("sentence", sentence), length(sentence).alias("size")
        ),
    )
    return _branch_node("paragraph", sentences)


def _section_nodes(paragraphs: Column) -> Column:
    def closes_section(number: Column) -> Column:
        paragraph = element_at(paragraphs, number)
        is_blank = paragraph["size"] == 1
        return is_blank | (paragraph["hash"] < "2") | (number == F.size(paragraphs))

    def between(ends: Column) -> Column:
        def section(end: Column, index: Column) -> Column:
            before = zeroifnull(get(ends, index - 1))
            return _branch_node(
                "section", F.slice(paragraphs, before + 1, end - before)
            )

        return transform(ends, section)

    return let(F.filter(sequence(lit(1), F.size(paragraphs)), closes_section), between)


def _sentence_keys(tree: Column) -> Column:
    """Each sentence as its hash followed by its size; sets of strings compare in linear time."""
    paragraphs = flatten(tree["children"]["children"])
    return transform(
        flatten(paragraphs["children"]),
        lambda sentence: concat(sentence["hash"], sentence["size"].cast("string")),
    )


def _total_length(keys: Column) -> Column:
    return aggregate(
        keys,
        lit(0).cast("long"),
        lambda total, key: total + key.substr(65, 10).cast("int"),
    )
