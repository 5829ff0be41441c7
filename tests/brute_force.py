"""Brute-force reference implementation of the clustering, using dense matrices in a single process."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    ids: list
    weights: list
    centers: np.ndarray


@dataclass
class Window:
    end: int
    post_ids: list
    vectors: np.ndarray
    before: Model
    after: Model
    split: tuple | None


def start_model(tables, n_clusters=None, dimensions=None):
    rows = tables.run("SELECT * FROM start_centers ORDER BY cluster_id")[:n_clusters]
    centers = np.array([row["center"][:dimensions] for row in rows])
    return Model(
        [row["cluster_id"] for row in rows], [row["weight"] for row in rows], centers
    )


def sq_distances(vectors, centers):
    return np.column_stack(
        [((vectors - center) ** 2).sum(axis=1) for center in centers]
    )


def assign(vectors, model):
    """Return the nearest cluster's id and squared distance for each vector."""
    assignments = []
    for distances in sq_distances(vectors, model.centers).tolist():
        assignments.append(
            next(
                pair
                for pair in zip(model.ids, distances)
                if pair[1] <= min(distances) + 1e-9
            )
        )
    return assignments


def update(model, vectors, decay=0.5, unit="points"):
    """Return the updated model and, if a split occurred, the ids of the largest and smallest clusters by weight."""
    labels = np.array([cluster_id for cluster_id, _ in assign(vectors, model)])
    weights = [
        weight * decay ** (len(vectors) if unit == "points" else 1)
        for weight in model.weights
    ]
    centers = model.centers.copy()
    for index, cluster_id in enumerate(model.ids):
        members = vectors[labels == cluster_id]
        if len(members):
            weights[index] += len(members)
            centers[index] += (
                len(members) / weights[index] * (members.mean(axis=0) - centers[index])
            )
    largest = weights.index(max(weights))
    smallest = weights.index(min(weights))
    if weights[smallest] >= 1e-8 * weights[largest]:
        return Model(model.ids, weights, centers), None
    weights[largest] = weights[smallest] = (weights[largest] + weights[smallest]) / 2
    for bucket, x in enumerate(centers[largest].tolist()):
        centers[largest, bucket], centers[smallest, bucket] = x + 0.001 * max(
            abs(x), 1
        ), x - 0.001 * max(abs(x), 1)
    return Model(model.ids, weights, centers), (model.ids[largest], model.ids[smallest])


def train(model, vectors, passes):
    for _ in range(passes if len(vectors) else 0):
        model, _ = update(model, vectors)
    return model


def idf(counts):
    return np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))


def window_ends(seconds):
    return [int(seconds // 20 + step) * 20 for step in (1, 2, 3)]


def count_vectors(term_frequencies, n_buckets=500):
    vectors = defaultdict(lambda: np.zeros(n_buckets))
    for row in term_frequencies:
        vectors[row["post_id"]][row["bucket"]] = row["tf"]
    return dict(vectors)


def compute_model_history(
    window_ends_by_post, tf_vectors, model, fixed_idf=None, **update_kwargs
):
    """Return the windows in time order, each with its vectors and the model before and after its update."""
    post_ids_by_window = defaultdict(list)
    for post_id, ends in window_ends_by_post.items():
        for end in ends:
            post_ids_by_window[end].append(post_id)
    windows = []
    for end, post_ids in sorted(post_ids_by_window.items()):
        vectors = np.array([tf_vectors[post_id] for post_id in post_ids])
        vectors = vectors * (idf(vectors) if fixed_idf is None else fixed_idf)
        windows.append(
            Window(
                end, post_ids, vectors, model, *update(model, vectors, **update_kwargs)
            )
        )
        model = windows[-1].after
    return windows


def rank_members(windows):
    rows = []
    for window in windows:
        assignments = zip(assign(window.vectors, window.after), window.post_ids)
        member_counts = defaultdict(int)
        for distance, post_id, cluster_id in sorted(
            (round(d, 6), post_id, c) for (c, d), post_id in assignments
        ):
            member_counts[cluster_id] += 1
            rows.append(
                {
                    "window_end": window.end,
                    "post_id": post_id,
                    "cluster_id": cluster_id,
                    "sq_dist": distance,
                    "member_rank": member_counts[cluster_id],
                }
            )
    return rows


def representatives(windows, texts):
    return [
        {
            "window_end": row["window_end"],
            "cluster_id": row["cluster_id"],
            "post_id": row["post_id"],
            "text": texts[row["post_id"]],
            "sq_dist": row["sq_dist"],
        }
        for row in rank_members(windows)
        if row["member_rank"] == 1
    ]


def page_rank(mentions, iterations=20):
    """Compute PageRank scores from (account, set of mentioned accounts) pairs, one pair per source row."""
    nodes = sorted({name for account, names in mentions for name in names | {account}})
    node_index = {name: i for i, name in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for account, names in mentions:
        for name in names - {account}:
            weights[node_index[account], node_index[name]] += 1
    in_degrees = (weights > 0).sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    uniform = np.ones(len(nodes)) / len(nodes)
    scores = uniform
    for _ in range(iterations):
        scores = 0.15 * uniform + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return [
        {"account": name, "score": score, "mentioned_by": count}
        for name, score, count in zip(nodes, scores.tolist(), in_degrees.tolist())
    ]
