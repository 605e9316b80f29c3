"""An exact similarity join on word shingles, implemented as a metric join on Jaccard distance.

Documents with identical shingle sets form an equivalence *class*, and only one representative per
class is joined. Exact filters (``shingles``) prune classes that cannot match and partition the rest
into regions. Regions are split recursively around pivots (``regions``, ``voronoi``), and every edge
is verified by a distance computed there. Shingles and sets are compared by 64-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siptally.llm.batches import temp_column_name
from siptally.llm.components import label_components
from siptally.llm.regions import build_initial_regions, join_regions
from siptally.llm.shingles import describe_sets, prefix_blocks, find_candidate_sets
from siptally.llm.tables import (
    KEY,
    join_as_struct,
    key_columns,
    store,
    store_with_metrics,
)
from siptally.llm.voronoi import MetricJoin
from siptally.operators.joins import hot_keys, salted_join


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words has one shingle. A null or blank text has none and never matches.
    Rows with the same ``doc_id`` and ``text`` get identical results. Null ids sort last, and ties
    are broken by a hash of the text. Other columns are ignored. Empty input produces empty output.

    ``task_load`` is the approximate maximum number of shingles that one task compares per join
    side. It affects only the query plan, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        task_load: int = 1_000_000,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "need 0 < threshold <= 1 and at least one word per shingle"
            )
        self._docs, self._task_load = docs, task_load
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        shingle_args = (shingle_words, self._threshold)

        texts = docs.select(*key_columns(), F.col("doc_id").cast("bigint"), "text")
        self._documents, (n_probed, self._hot) = store_with_metrics(
            describe_sets(texts, *shingle_args),
            "documents",
            F.sum("n_probed"),
            hot_keys("set_id"),
        )
        classes = self._documents.filter("n_shingles > 0").groupBy("set_id")
        classes = classes.agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first"),
            *(
                F.max(count_col).alias(count_col)
                for count_col in ("n_shingles", "n_probed")
            ),
        )
        self._classes = store(classes, "classes")
        self._sets = find_candidate_sets(
            texts, self._classes, n_probed or 0, *shingle_args
        )
        self._regions = build_initial_regions(
            prefix_blocks(self._sets, self._threshold), task_load
        )

    def _links(self, spanning: bool) -> DataFrame:
        join = MetricJoin(self._threshold, spanning)
        return join_regions(
            self._regions, self._sets.drop("n_shingles"), join, self._task_load
        )

    def _with_first(self, representatives: DataFrame) -> DataFrame:
        """Add each row's representative as ``first``. Rows without words represent themselves."""
        joined = salted_join(
            self._documents, representatives, ["set_id"], self._hot, "left"
        )
        return joined.withColumn("first", F.coalesce("first", F.struct(*KEY, "doc_id")))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (lowest id in the class) per row."""
        members = self._with_first(self._classes.select("set_id", "first"))
        return members.selectExpr("doc_id", "n_shingles", "first.doc_id AS class_id")

    def pairs(self) -> DataFrame:
        """Return each matching pair of classes once, ordered as ``class_id``, ``other_class_id``.

        The pair count is quadratic in the size of a near-duplicate cluster; ``components`` avoids
        enumerating the pairs.
        """
        edges = self._links(spanning=False).filter("a != b")
        pairs = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        pairs, hot_ids_by_side = store_with_metrics(
            pairs, "pairs", hot_keys("a"), hot_keys("b")
        )
        for side, hot_ids in zip("ab", hot_ids_by_side):
            representatives = self._classes.selectExpr(
                f"set_id AS {side}", f"first AS first_{side}"
            )
            pairs = salted_join(pairs, representatives, [side], hot_ids)
        return pairs.selectExpr(
            "least(first_a, first_b).doc_id AS class_id",
            "greatest(first_a, first_b).doc_id AS other_class_id",
        )

    def _grouped(self) -> DataFrame:
        labels = label_components(self._links(spanning=True))
        classes = self._classes.select("set_id", "first")
        labelled, (hot_labels,) = store_with_metrics(
            classes.join(labels, "set_id"), "linked", hot_keys("label")
        )
        component_roots = labelled.groupBy("label").agg(F.min("first").alias("head"))
        component_roots = salted_join(
            labelled.drop("first"), component_roots, ["label"], hot_labels
        )
        representatives = classes.join(component_roots, "set_id", "left")
        representatives = representatives.selectExpr(
            "set_id", "coalesce(head, first) AS first"
        )
        return self._with_first(store(representatives, "groups"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest reachable id) per row."""
        return self._grouped().selectExpr(
            "doc_id", "n_shingles", "first.doc_id AS component_id"
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate by keeping the first document of each component, with all of its columns.

        Ties on ``doc_id`` and ``text`` are broken by a hash of the other columns.
        """
        representatives = self._grouped().filter(
            "struct(rank_id, text_hash, doc_id) = first"
        )
        representatives = representatives.groupBy(*KEY).count()
        representatives, (max_count,) = store_with_metrics(
            representatives, "first-documents", F.max("count")
        )
        first_docs, _ = join_as_struct(self._docs, representatives, "left_semi")
        if max_count == 1:
            return first_docs
        rank_col = temp_column_name()
        dedup_window = Window.partitionBy(*key_columns()).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        return (
            first_docs.withColumn(rank_col, F.row_number().over(dedup_window))
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
