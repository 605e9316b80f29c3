"""Main text extraction from web pages using a minimum graph cut.

A linear classifier scores each text block with its log odds of being content, which become the
block's capacity to the content or boilerplate terminal. Edges connect blocks that are consecutive
or close together in the DOM tree. The minimum cut gives the optimal labelling of the whole page,
so a short paragraph in an article is kept and a long sentence in a footer is dropped.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.batches import with_computed_columns, map_texts
from siptally.llm.linear import SparseMatrix, fit_logistic
from siptally.llm.min_cut import minimum_cut
from siptally.llm.page_blocks import Block, Element, parse_blocks
from siptally.llm.page_features import block_features

# Default feature weights, in log odds of being content, for use without labelled pages.
WEIGHTS = {
    "constant": -1.5,
    "length": 0.8,
    "sentence": 0.5,
    "prose_tag": 1.0,
    "headline": 1.5,
    "links": -4.0,
    "bare_links": -6.0,
    "notice": -3.0,
    "in_article": 5.0,
    "beside_article": -5.0,
    "in_densest": 2.5,
    "beside_densest": -1.5,
    "in_listing": -4.0,
    "in_furniture": -20.0,
}

# Scale factor that converts log odds to integer capacities.
_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS, smoothness: float = 1.5
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, plus ``n_blocks`` and ``n_content_blocks``.

    Content blocks are joined in page order, separated by blank lines. A page that is null, empty
    or has no content yields an empty string. Rows are processed independently, with no shuffle.
    ``smoothness`` is the cost, in log odds, of cutting an edge between two sibling blocks.
    Empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts, block_counts, content_counts = [], [], []
        for html in batch["text"].to_pylist():
            labelled = label_blocks(html or "", weights, smoothness)
            content = [text for text, is_content in labelled if is_content]
            texts.append("\n\n".join(content))
            block_counts.append(len(labelled))
            content_counts.append(len(content))
        return {
            "text": texts,
            "n_blocks": block_counts,
            "n_content_blocks": content_counts,
        }

    schema = "text string, n_blocks bigint, n_content_blocks bigint"
    return with_computed_columns(
        pages, extract_batch, schema, [F.expr("make_valid_utf8(html) AS text")]
    )


def fit_block_weights(
    examples: DataFrame, max_blocks: int = 200_000
) -> dict[str, float]:
    """Fit the classifier weights on pages with ``html`` and ground-truth main ``text``.

    Training uses at most ``max_blocks`` blocks, sampled by hash. Pages with a null in either column
    are ignored. ``WEIGHTS`` is both the starting point and the regularisation prior.
    """
    columns = ["draw", "target", *WEIGHTS]

    def build_training_rows(batch: pa.RecordBatch) -> dict:
        rows = []
        for page in batch.to_pylist():
            elements, blocks = parse_blocks(page["text"])
            unmatched = Counter(page["main"].split("\n\n"))
            sample_hash = zlib.crc32(page["text"].encode())
            for block, features in zip(blocks, block_features(elements, blocks)):
                sample_hash = zlib.crc32(block.text.encode(), sample_hash)
                rows.append(
                    [
                        sample_hash,
                        unmatched[block.text] > 0,
                        *(features[name] for name in WEIGHTS),
                    ]
                )
                unmatched[block.text] -= 1
        return dict(zip(columns, np.array(rows, float).reshape(-1, len(columns)).T))

    pages = examples.selectExpr(
        "make_valid_utf8(html) text", "make_valid_utf8(text) main"
    ).dropna()
    blocks = map_texts(
        pages, build_training_rows, ", ".join(f"{name} double" for name in columns)
    )
    sample = blocks.orderBy(*columns).limit(max_blocks).toArrow()
    matrix = np.column_stack([sample[name].to_numpy() for name in WEIGHTS])
    features = SparseMatrix(
        len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)]
    )
    penalties = np.full(len(WEIGHTS), 0.01)
    prior = np.array([*WEIGHTS.values()])
    fitted = fit_logistic(features, sample["target"].to_numpy(), penalties, prior)
    return dict(zip(WEIGHTS, fitted.tolist()))


def label_blocks(
    html: str, weights: Mapping[str, float] = WEIGHTS, smoothness: float = 1.5
) -> list[tuple[str, bool]]:
    """Return a ``(text, is_content)`` pair for each block of a page."""
    elements, blocks = parse_blocks(html)
    gains = [
        round(_SCALE * sum(weights[name] * value for name, value in features.items()))
        for features in block_features(elements, blocks)
    ]
    labels = minimum_cut(
        gains, _smoothness_edges(elements, blocks, _SCALE * smoothness)
    )
    return [(block.text, label) for block, label in zip(blocks, labels)]


def _smoothness_edges(
    elements: Sequence[Element], blocks: Sequence[Block], base_capacity: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block and the previous matching sibling.

    Capacity to the previous block decays with tree distance. Siblings match on tag and names.
    """
    last_block_by_element: dict[Element, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(
                base_capacity * (2 / max(block.distance, 2)) ** 2
            )
        element = elements[block.element]
        if element in last_block_by_element:
            yield last_block_by_element[element], index, round(base_capacity)
        last_block_by_element[element] = index
