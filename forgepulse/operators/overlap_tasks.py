"""Executor-side code that compares two blocks of repository classes with the same anchor user."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = """anchor long, repo_id long, related_size long, offers array<long>,
    shared_users long, similarity double"""

_USERS_PER_MATMUL = 2_048


def find_most_similar_classes(classes: pa.Table, keep: int) -> pa.Table:
    """Return each class's top ``keep`` matches in the other block that share a higher-degree user."""
    classes = classes.sort_by("repo_id")
    low_block, high_block = (
        classes.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
    )
    shared_counts = _count_shared_users(low_block["wider"], high_block["wider"]) + 1
    matches = [_best(low_block, high_block, shared_counts, keep)]
    if classes["low"][0] != classes["high"][0]:
        matches.append(_best(high_block, low_block, shared_counts.T.copy(), keep))
    return pa.concat_tables(matches)


def _count_shared_users(rows: pa.ChunkedArray, columns: pa.ChunkedArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying binary incidence matrices."""
    flattened_inputs = [
        (
            pc.list_flatten(user_lists).to_numpy(),
            pc.list_parent_indices(user_lists).to_numpy(),
            len(user_lists),
        )
        for user_lists in (rows, columns)
    ]
    common_users = np.intersect1d(flattened_inputs[0][0], flattened_inputs[1][0])
    shared_counts = np.zeros((len(rows), len(columns)), np.int32)
    for start in range(0, len(common_users), _USERS_PER_MATMUL):
        user_batch = common_users[start : start + _USERS_PER_MATMUL]
        matrices = []
        for users, class_indices, class_count in flattened_inputs:
            in_batch = np.isin(users, user_batch)
            matrices.append(np.zeros((class_count, len(user_batch)), np.float32))
            matrices[-1][
                class_indices[in_batch], np.searchsorted(user_batch, users[in_batch])
            ] = 1
        shared_counts += (matrices[0] @ matrices[1].T).astype(np.int32)
    return shared_counts


def _best(
    queries: pa.Table, candidates: pa.Table, shared_counts: np.ndarray, keep: int
) -> pa.Table:
    """Select the top ``keep`` candidates per query. Ties go to the first, with the smallest id."""
    union_sizes = (
        queries["size"].to_numpy()[:, None]
        + candidates["size"].to_numpy()
        - shared_counts
    )
    remaining_scores = np.where(shared_counts > 1, shared_counts / union_sizes, 0)
    rows = [np.empty(0, int)]
    columns = [np.empty(0, int)]
    for _ in range(min(keep, len(candidates))):
        best_columns = remaining_scores.argmax(axis=1)
        rows.append(
            np.flatnonzero(remaining_scores[np.arange(len(queries)), best_columns])
        )
        columns.append(best_columns[rows[-1]])
        remaining_scores[rows[-1], columns[-1]] = 0
    row_indices = np.concatenate(rows)
    column_indices = np.concatenate(columns)
    return pa.table(
        {
            "anchor": queries["anchor"].take(row_indices),
            "repo_id": queries["repo_id"].take(row_indices),
            "related_size": candidates["size"].take(column_indices),
            "offers": candidates["offers"]
            .take(column_indices)
            .cast(pa.list_(pa.int64())),
            "shared_users": shared_counts[row_indices, column_indices].astype(np.int64),
            "similarity": shared_counts[row_indices, column_indices]
            / union_sizes[row_indices, column_indices],
        }
    )
