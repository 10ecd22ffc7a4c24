"""Column functions for computing image embeddings, comparing them and scoring pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from twinsight.arrow import batch_udf, binary_to_matrix, matrix_to_list_array
from twinsight.functions import ColumnOrName
from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.kernels.network import ENCODING_SIZE, Network, Weights


def encoding(
    pixels: ColumnOrName,
    *weight_sets: Weights,
    sizes: Architecture = DEFAULT_ARCHITECTURE,
) -> Column:
    """Embed a model-shaped image with each set of weights and concatenate the results."""

    def encode(images: pa.Array) -> pa.Array:
        batch = binary_to_matrix(images)
        network = Network(weight_sets[0], architecture=sizes)
        return matrix_to_list_array(
            np.hstack([network.load(weights).encode(batch) for weights in weight_sets])
        )

    return batch_udf(encode, "array<double>")(pixels)


def is_valid_embedding(column: str = "embedding") -> Column:
    """Check that the array has exactly 64 finite, non-null elements. Never null."""
    # Without a match, array_contains returns null rather than false if the array contains a null.
    return expr(
        f"(size({column}) = {ENCODING_SIZE} AND NOT array_contains({column}, float('NaN'))"
        f" AND array_min({column}) > float('-inf') AND array_max({column}) < float('inf')) IS TRUE"
    )


def absolute_difference(left: str, right: str) -> Column:
    """Compute the element-wise absolute difference in double precision."""
    return expr(f"array({', '.join(_abs_diff_terms(left, right))})")


def l1_distance(left: str, right: str) -> Column:
    return expr(_balanced_sum_expr(_abs_diff_terms(left, right)))


def head_score(left: str, right: str, head: Weights, output_index: int) -> Column:
    """Compute one sigmoid output of the head from the absolute difference of two embeddings."""
    weights = head["head_w"][output_index].tolist()
    bias = head["head_b"][output_index].item()
    terms = [
        f"{w!r}D * {diff}"
        for w, diff in zip(weights, _abs_diff_terms(left, right, len(weights)))
    ]
    return expr(f"1 / (1 + exp(-({_balanced_sum_expr(terms)} + {bias!r}D)))")


def _abs_diff_terms(left: str, right: str, size: int = ENCODING_SIZE) -> list[str]:
    """Build one SQL term per element. Unrolled terms use codegen; higher-order functions are interpreted."""
    return [f"abs(double(get({left}, {i})) - get({right}, {i}))" for i in range(size)]


def _balanced_sum_expr(terms: list[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:mid])} + {_balanced_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )
