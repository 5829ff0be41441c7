"""Test queries with no SQL equivalent against brute-force reference results or expected invariants."""

import math
import re
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from chatterscope.functions.text import term_bucket
from chatterscope.plans import (
    accounts,
    corpus_topics,
    feed,
    terms,
    trending,
    window_topics,
)
from chatterscope.plans.sql import build_statement
from tests import brute_force
from tests.odd_tables import SYNTHETIC
from tests.support import assert_rows_equal, at, records, collect_sorted_tuples

DATASETS = [SYNTHETIC]

# Actual and expected distances are both rounded to six decimals before comparison.
ROUNDING_TOLERANCE = 1.5e-6


def split_terms(clean_text):
    return re.split(r"[ \t-\r]", clean_text)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def to_long_format(model, **keys):
    return [
        {
            **keys,
            "cluster_id": cluster_id,
            "bucket": bucket,
            "weight": weight,
            "coordinate": coordinate,
        }
        for cluster_id, weight, center in zip(
            model.ids, model.weights, model.centers.tolist()
        )
        for bucket, coordinate in enumerate(center)
    ]


def assert_quantile(estimate, values, quantile):
    rank_tolerance = 0.002 * len(values) + 1
    candidates = [
        value
        for rank, value in enumerate(sorted(values), 1)
        if abs(rank - quantile * len(values)) <= rank_tolerance
    ]
    assert any(abs(estimate - value) <= ROUNDING_TOLERANCE for value in candidates)


class ReferenceResults:
    """Brute-force reference results derived from the term counts computed by DuckDB."""

    def __init__(self, tables):
        self.tables = tables
        self.start = brute_force.start_model(tables)
        self.posts = {row["post_id"]: row for row in tables.expected("keyword_filter")}
        self.texts = {post_id: row["text"] for post_id, row in self.posts.items()}
        self.ends = {
            post_id: brute_force.window_ends(row["received_at"])
            for post_id, row in self.posts.items()
        }
        self.counts = brute_force.count_vectors(tables.expected("hashed_term_counts"))
        self.windows = brute_force.compute_model_history(
            self.ends, self.counts, self.start
        )
        self.members = brute_force.rank_members(self.windows)
        self.representatives = brute_force.representatives(self.windows, self.texts)

    @cached_property
    def terms(self):
        cleaned = self.tables.expected("post_clean")
        return {
            row["post_id"]: split_terms(row["clean_text"])
            for row in cleaned
            if row["post_id"] in self.posts
        }

    @cached_property
    def corpus_idf(self):
        weights = {
            row["bucket"]: row["idf"] for row in self.tables.expected("corpus_idf_fit")
        }
        return np.array([weights[bucket] for bucket in range(500)])

    @cached_property
    def corpus(self):
        rows = self.tables.expected("corpus_dense_vectors")
        return [row["row_id"] for row in rows], np.reshape(
            [row["features"] for row in rows], (-1, 500)
        )

    @cached_property
    def pretrained(self):
        return brute_force.train(self.start, self.corpus[1], 10)

    @cached_property
    def scored(self):
        vectors = (
            np.reshape([self.counts[post_id] for post_id in self.posts], (-1, 500))
            * self.corpus_idf
        )
        return [
            {
                "post_id": post["post_id"],
                "received_at": post["received_at"],
                "cluster_id": cluster,
                "sq_dist": distance,
            }
            for post, (cluster, distance) in zip(
                self.posts.values(), brute_force.assign(vectors, self.pretrained)
            )
        ]

    @cached_property
    def snapshots(self):
        by_window = group_rows(
            sorted(self.representatives, key=lambda row: row["cluster_id"]),
            "window_end",
        )
        return [
            {
                "window_end": row["window_end"],
                "matching_posts": row["matching_posts"],
                "clusters": [
                    {"cluster_id": r["cluster_id"], "text": r["text"]}
                    for r in by_window[row["window_end"],]
                ],
            }
            for row in self.tables.expected("window_post_counts")
        ]


@pytest.fixture(scope="module")
def truth(tables):
    return ReferenceResults(tables)


def test_stream_stores_the_nearest_member_of_each_cluster(spark, data_dir, truth):
    assert_rows_equal(
        trending.trending_clusters_stream(spark, data_dir),
        truth.representatives,
        ROUNDING_TOLERANCE,
    )


def test_backfill_matches_reference_snapshots(spark, data_dir, truth):
    assert_rows_equal(
        trending.trending_clusters_backfill(spark, data_dir), truth.snapshots
    )


def test_restart_matches_uninterrupted_run(spark, data_dir, truth):
    representative_ids = {
        (row["window_end"], row["cluster_id"]): row["post_id"]
        for row in truth.representatives
    }
    expected = [
        {
            "window_end": window.end,
            "cluster_id": cluster_id,
            "weight": weight,
            "post_id": representative_ids.get((window.end, cluster_id)),
            "text": truth.texts.get(representative_ids.get((window.end, cluster_id))),
        }
        for window in truth.windows
        for cluster_id, weight in zip(window.after.ids, window.after.weights)
    ]
    assert_rows_equal(trending.trending_clusters_restart(spark, data_dir), expected)


def test_event_time_windows_exclude_late_and_duplicate_deliveries(
    spark, data_dir, tables, truth
):
    ends = {
        post["post_id"]: [
            end
            for end in brute_force.window_ends(post["published_at"])
            if post["received_at"] < end + 10
        ]
        for post in tables.expected("message_archive_merge")
        if post["post_id"] in truth.posts
    }
    expected = brute_force.representatives(
        brute_force.compute_model_history(ends, truth.counts, truth.start), truth.texts
    )
    assert_rows_equal(
        trending.trending_clusters_event_time(spark, data_dir),
        expected,
        ROUNDING_TOLERANCE,
    )


def test_warm_start_resumes_from_pretrained_model(spark, data_dir, truth):
    windows = brute_force.compute_model_history(
        truth.ends, truth.counts, truth.pretrained, truth.corpus_idf
    )
    expected = brute_force.representatives(windows, truth.texts)
    assert_rows_equal(
        trending.trending_clusters_warm_start(spark, data_dir),
        expected,
        ROUNDING_TOLERANCE,
    )


def test_cold_start_assigns_every_post_and_is_no_worse_than_a_single_centroid(
    spark, data_dir, truth
):
    rows = records(trending.trending_clusters_cold_start(spark, data_dir))
    assert sorted(group_rows(rows, "window_end", "post_id")) == sorted(
        group_rows(truth.members, "window_end", "post_id")
    )
    assert len(rows) == len(truth.members)
    for members in group_rows(rows, "window_end", "cluster_id").values():
        nearest = min(members, key=lambda row: (row["sq_dist"], row["post_id"]))
        assert [row for row in members if row["is_representative"]] == [nearest]
    by_window = group_rows(rows, "window_end")
    for window in truth.windows:
        members = by_window[window.end,]
        assignments = {
            (truth.texts[row["post_id"]], row["cluster_id"], row["sq_dist"])
            for row in members
        }
        assert len(assignments) == len({text for text, _, _ in assignments})
        if len(members) >= 30:
            assert (
                np.mean([row["sq_dist"] for row in members])
                <= window.vectors.var(axis=0).sum() + 1e-5
            )


def test_reports_list_the_representatives(spark, data_dir, truth):
    expected = []
    for snapshot in truth.snapshots:
        entries = [
            f"{entry['cluster_id']}, {entry['text']}" for entry in snapshot["clusters"]
        ]
        end = at(snapshot["window_end"])
        heading = [
            "-" * 25,
            f"Window ending {end:%Y-%m-%dT%H:%M:%SZ} for the past 60 seconds",
            "",
        ]
        body = (
            ["Clusters in this window:", *entries]
            if entries
            else ["No clusters in this window."]
        )
        expected.append(
            {"window_end": snapshot["window_end"], "report": "\n".join(heading + body)}
        )
    assert_rows_equal(trending.window_report(spark, data_dir), expected)


def test_history_report_summarizes_stored_snapshots(spark, data_dir, tables, truth):
    rankings = group_rows(
        sorted(
            tables.expected("trending_hashtags_stream"), key=lambda row: row["place"]
        ),
        "window_end",
    )
    clusters = {
        row["window_end"]: [entry["text"] for entry in row["clusters"]]
        for row in truth.snapshots
    }
    hashtags = {end: [row["name"] for row in rankings[end,]] for end in clusters}
    ends = sorted(clusters)
    expected = []
    for kind, entries_by_window in {"clusters": clusters, "hashtags": hashtags}.items():
        expected += [
            (kind, "recent", "", end, end, 1, entries_by_window[end])
            for end in ends[-5:]
        ]
        expected += [
            (kind, "gap", "", a, b, (b - a) // 20 - 1, None)
            for a, b in zip(ends, ends[1:])
            if b - a > 20
        ]
    for text in set().union(*clusters.values()):
        active_ends = [end for end in ends if text in clusters[end]]
        expected.append(
            (
                "clusters",
                "lifetime",
                text,
                active_ends[0],
                active_ends[-1],
                len(active_ends),
                None,
            )
        )
    for name in set().union(*hashtags.values()):
        active_ends = np.array([end for end in ends if name in hashtags[end]])
        for streak in np.split(
            active_ends, np.flatnonzero(np.diff(active_ends) > 20) + 1
        ):
            expected.append(
                ("hashtags", "streak", name, streak[0], streak[-1], len(streak), None)
            )
    assert collect_sorted_tuples(
        trending.run_history_report(spark, data_dir)
    ) == sorted(expected)


def test_model_history(spark, data_dir, truth):
    expected = [
        row
        for window in truth.windows
        for row in to_long_format(window.after, window_end=window.end)
    ]
    assert_rows_equal(window_topics.model_history(spark, data_dir), expected, 1e-9)


def test_cluster_members(spark, data_dir, truth):
    assert_rows_equal(
        window_topics.cluster_members(spark, data_dir),
        truth.members,
        ROUNDING_TOLERANCE,
    )


def test_cluster_stats(spark, data_dir, truth):
    members = group_rows(truth.members, "window_end", "cluster_id")
    expected = []
    for window in truth.windows:
        split_source, split_target = window.split or (None, None)
        for cluster_id, old_center, new_center in zip(
            window.after.ids, window.before.centers, window.after.centers
        ):
            distances = [row["sq_dist"] for row in members[window.end, cluster_id]]
            expected.append(
                {
                    "window_end": window.end,
                    "cluster_id": cluster_id,
                    "members": len(distances),
                    "min_sq_dist": min(distances, default=None),
                    "mean_sq_dist": (
                        sum(distances) / len(distances) if distances else None
                    ),
                    "max_sq_dist": max(distances, default=None),
                    "sq_shift": float(((new_center - old_center) ** 2).sum()),
                    "split_from": split_source if cluster_id == split_target else None,
                }
            )
    assert_rows_equal(
        window_topics.cluster_stats(spark, data_dir), expected, ROUNDING_TOLERANCE
    )


def test_cluster_top_terms(spark, data_dir, truth):
    def count_posts_per_term(post_ids):
        return Counter(
            term for post_id in post_ids for term in set(truth.terms[post_id]) - {""}
        )

    window_stats = {
        window.end: (len(window.post_ids), count_posts_per_term(window.post_ids))
        for window in truth.windows
    }
    expected = []
    for (end, cluster_id), members in group_rows(
        truth.members, "window_end", "cluster_id"
    ).items():
        n, doc_freq = window_stats[end]
        counts = count_posts_per_term(row["post_id"] for row in members)
        scores = {
            term: round(count * math.log((n + 1) / (doc_freq[term] + 1)), 6)
            for term, count in counts.items()
        }
        for rank, term in enumerate(
            sorted(scores, key=lambda term: (-scores[term], term))[:5], 1
        ):
            row = {
                "place": rank,
                "term": term,
                "posts": counts[term],
                "score": scores[term],
            }
            expected.append({"window_end": end, "cluster_id": cluster_id, **row})
    assert_rows_equal(
        window_topics.cluster_top_terms(spark, data_dir), expected, ROUNDING_TOLERANCE
    )


def test_cluster_transitions(spark, data_dir, truth):
    labels = {
        (row["window_end"], row["post_id"]): row["cluster_id"] for row in truth.members
    }
    transitions = Counter(
        (end, labels[end - 20, post], target)
        for (end, post), target in labels.items()
        if (end - 20, post) in labels
    )
    source_totals = Counter((end, source) for end, source, _ in transitions.elements())
    expected = [
        {
            "window_end": end,
            "from_cluster": source,
            "to_cluster": target,
            "posts": n,
            "share": n / source_totals[end, source],
        }
        for (end, source, target), n in transitions.items()
    ]
    assert_rows_equal(window_topics.cluster_transitions(spark, data_dir), expected)


def test_novel_posts(spark, data_dir, truth):
    expected = []
    for window in truth.windows:
        novelty = (
            brute_force.sq_distances(window.vectors, window.before.centers)
            .min(axis=1)
            .round(6)
            .tolist()
        )
        new_posts = [
            (-score, post)
            for score, post in zip(novelty, window.post_ids)
            if truth.ends[post][0] == window.end
        ]
        for rank, (negated_score, post_id) in enumerate(sorted(new_posts)[:5], 1):
            row = {
                "place": rank,
                "post_id": post_id,
                "text": truth.texts[post_id],
                "novelty": -negated_score,
            }
            expected.append({"window_end": window.end, **row})
    assert_rows_equal(
        window_topics.novel_posts(spark, data_dir), expected, ROUNDING_TOLERANCE
    )


def test_decay_sweep(spark, data_dir, truth):
    def compute_cost(vectors, model):
        return float(
            brute_force.sq_distances(vectors, model.centers).min(axis=1).mean()
        )

    expected = [
        {
            "decay_unit": unit,
            "decay": decay,
            "window_end": window.end,
            "cost_before": compute_cost(window.vectors, window.before),
            "cost_after": compute_cost(window.vectors, window.after),
            "did_split": window.split is not None,
        }
        for unit, decay in [
            ("points", 0.5),
            ("points", 0.999),
            ("batches", 0.5),
            ("batches", 1.0),
        ]
        for window in brute_force.compute_model_history(
            truth.ends, truth.counts, truth.start, decay=decay, unit=unit
        )
    ]
    assert_rows_equal(
        window_topics.decay_sweep(spark, data_dir), expected, ROUNDING_TOLERANCE
    )


def test_pretraining(spark, data_dir, truth):
    assert_rows_equal(
        corpus_topics.cluster_pretrain(spark, data_dir),
        to_long_format(truth.pretrained),
        1e-9,
    )


def test_crawl_to_model_trains_on_the_collected_corpus(spark, data_dir, tables, truth):
    collected = tables.with_table(
        "corpus_rows",
        f"SELECT status_id AS row_id, * FROM ({build_statement('corpus_collect')})",
    )
    vectors = np.reshape(
        [row["features"] for row in collected.expected("corpus_dense_vectors")],
        (-1, 500),
    )
    idf_by_bucket = {row["bucket"]: row for row in collected.expected("corpus_idf_fit")}
    model_rows = to_long_format(brute_force.train(truth.start, vectors, 10))
    expected = [
        {"cluster_id": row["cluster_id"]} | idf_by_bucket[row["bucket"]] | row
        for row in model_rows
    ]
    assert_rows_equal(corpus_topics.crawl_to_model(spark, data_dir), expected, 1e-9)


def test_topic_scoring(spark, data_dir, truth):
    assert_rows_equal(
        corpus_topics.topic_scoring_stream(spark, data_dir),
        truth.scored,
        ROUNDING_TOLERANCE,
    )


def test_topic_window_shares(spark, data_dir, truth):
    post_counts = Counter(
        (end, row["cluster_id"])
        for row in truth.scored
        for end in truth.ends[row["post_id"]]
    )
    window_totals = {window.end: len(window.post_ids) for window in truth.windows}
    expected = [
        {
            "window_end": end,
            "cluster_id": cluster_id,
            "posts": count,
            "share": count / window_totals[end],
        }
        for (end, cluster_id), count in post_counts.items()
    ]
    assert_rows_equal(corpus_topics.topic_window_shares(spark, data_dir), expected)


def test_distance_quantiles(spark, data_dir, truth):
    scored = group_rows(truth.scored, "cluster_id")
    rows = records(corpus_topics.approx_distance_quantiles(spark, data_dir))
    assert {(row["cluster_id"],): row["posts"] for row in rows} == {
        key: len(posts) for key, posts in scored.items()
    }
    for row in rows:
        for percent in (50, 90, 99):
            assert_quantile(
                row[f"p{percent}"],
                [post["sq_dist"] for post in scored[row["cluster_id"],]],
                percent / 100,
            )


def test_silhouette_matches_pairwise_definition(spark, data_dir, truth):
    _, vectors = truth.corpus
    labels = np.array(
        [cluster_id for cluster_id, _ in brute_force.assign(vectors, truth.pretrained)]
    )
    scores = defaultdict(list)
    for vector, label in zip(vectors, labels.tolist()):
        distances = ((vectors - vector) ** 2).sum(axis=1)
        intra_dists = distances[labels == label]
        inter_means = [
            distances[labels == other].mean()
            for other in set(labels.tolist()) - {label}
        ]
        a, b = (
            (intra_dists.sum() / (len(intra_dists) - 1), min(inter_means))
            if len(intra_dists) > 1 and inter_means
            else (1, 1)
        )
        scores[label].append((b - a) / max(a, b))
    expected = [
        {"cluster_id": k, "members": len(v), "silhouette": float(np.mean(v))}
        for k, v in scores.items()
    ]
    assert_rows_equal(corpus_topics.cluster_silhouette(spark, data_dir), expected)


def test_cluster_count_sweep_converges_for_every_k(spark, data_dir, truth):
    row_ids, vectors = truth.corpus
    actual = group_rows(
        records(corpus_topics.cluster_count_sweep(spark, data_dir)), "k", "row_id"
    )
    assert sum(map(len, actual.values())) == 4 * len(row_ids)
    num_distinct = len({vector.tobytes() for vector in vectors})
    for k in (2, 5, 10, 20) if row_ids else ():
        labels = np.array([actual[k, row_id][0]["cluster_id"] for row_id in row_ids])
        cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
        assert set(cluster_ids) <= set(range(k)) and len(cluster_ids) == min(
            k, num_distinct
        )
        assert (
            len({(vector.tobytes(), label) for vector, label in zip(vectors, labels)})
            == num_distinct
        )
        distances = brute_force.sq_distances(
            vectors, [vectors[labels == label].mean(axis=0) for label in cluster_ids]
        )
        assigned_dists = distances[np.arange(len(cluster_indices)), cluster_indices]
        assert np.allclose(
            [actual[k, row_id][0]["sq_dist"] for row_id in row_ids],
            assigned_dists,
            rtol=0,
            atol=1e-6,
        )
        assert np.mean(assigned_dists <= distances.min(axis=1) + 1e-6) >= 0.99


def test_corpus_topic_summary(spark, data_dir, tables):
    rows = tables.expected("corpus_replay_stream")
    vocabulary = [
        (term,)
        for term in {term for row in rows for term in split_terms(row["clean_text"])}
    ]
    hashed_df = spark.createDataFrame(vocabulary, "term string").select(
        "term", term_bucket(col("term"), 200)
    )
    bucket_by_term = dict(hashed_df.collect())
    counts = np.zeros((len(rows), 200))
    for vector, row in zip(counts, rows):
        np.add.at(
            vector, [bucket_by_term[term] for term in split_terms(row["clean_text"])], 1
        )
    vectors = counts * brute_force.idf(counts)
    model = brute_force.train(brute_force.start_model(tables, 2, 200), vectors, 1)
    members_by_cluster = defaultdict(list)
    for row, (cluster_id, distance) in zip(rows, brute_force.assign(vectors, model)):
        members_by_cluster[cluster_id].append(
            (round(distance, 6), row["row_id"], row["text"])
        )
    expected = []
    for cluster_id, members in members_by_cluster.items():
        distance, row_id, text = min(members)
        representative = {"row_id": row_id, "text": text, "sq_dist": distance}
        expected.append(
            {"cluster_id": cluster_id, "members": len(members), **representative}
        )
    assert_rows_equal(
        corpus_topics.corpus_topic_summary(spark, data_dir),
        expected,
        ROUNDING_TOLERANCE,
    )


def test_embedding_clusters(spark, data_dir, tables):
    valid_embeddings = {
        row["vec_id"]: row["embedding"]
        for row in tables.run("SELECT * FROM embeddings")
        if len(row["embedding"] or []) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    vectors = np.reshape(list(valid_embeddings.values()), (-1, 64))
    model = brute_force.train(
        brute_force.start_model(tables, dimensions=64), vectors, 10
    )
    members = brute_force.rank_members(
        [brute_force.Window(0, list(valid_embeddings), vectors, model, model, None)]
    )
    expected = [
        {
            "vec_id": row["post_id"],
            "cluster_id": row["cluster_id"],
            "sq_dist": row["sq_dist"],
            "is_representative": row["member_rank"] == 1,
        }
        for row in members
    ]
    assert_rows_equal(
        corpus_topics.embedding_clusters(spark, data_dir), expected, ROUNDING_TOLERANCE
    )


def test_heavy_hitters_within_error_bound(spark, data_dir, truth):
    counts = Counter(
        term for post_terms in truth.terms.values() for term in post_terms if term
    )
    total = counts.total()
    rows = records(terms.approx_heavy_terms(spark, data_dir))
    assert {row["term"] for row in rows} >= {
        term for term, count in counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert row["total"] == total and counts[row["term"]] >= 0.004 * total
        assert abs(row["estimate"] - counts[row["term"]]) <= 0.001 * total


def test_window_reach_within_error_bound(spark, data_dir, tables):
    posts_by_window = defaultdict(list)
    for post in tables.expected("message_decode"):
        for end in brute_force.window_ends(post["received_at"]):
            posts_by_window[end].append(post)
    rows = records(feed.approx_window_reach(spark, data_dir))
    assert {row["window_end"]: row["posts"] for row in rows} == {
        end: len(posts) for end, posts in posts_by_window.items()
    }
    for row in rows:
        posts = posts_by_window[row["window_end"]]
        tags = [
            tag
            for post in posts
            for tag in regex.findall(r"(?<![\pL\pN_])#([\pL\pN_]+)", post["text"])
        ]
        for column, names in {
            "accounts": [post["account"] for post in posts],
            "hashtags": tags,
        }.items():
            exact = len({name.lower() for name in names if name is not None})
            assert abs(row[column] - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_delivery_lag_quantiles(spark, data_dir, tables):
    deliveries = tables.run(
        """SELECT epoch_us(received_at) // 60000000 * 60 AS minute,
                  floor((epoch_us(received_at) - epoch_us(published_at)) / 1000) AS lag FROM messages"""
    )
    lags = {
        minute: [row["lag"] for row in rows]
        for (minute,), rows in group_rows(deliveries, "minute").items()
    }
    rows = records(feed.approx_delivery_lag(spark, data_dir))
    exact_stats = {
        row["minute_start"]: (row["deliveries"], row["max_ms"]) for row in rows
    }
    assert exact_stats == {
        minute: (len(values), max(values)) for minute, values in lags.items()
    }
    for row in rows:
        for percent in (50, 95, 99):
            assert_quantile(
                row[f"p{percent}_ms"], lags[row["minute_start"]], percent / 100
            )


def test_mention_influence(spark, data_dir, tables):
    mentions = [
        (
            row["account"].lower(),
            set((row["user_mentions"] or "").lower().split("|")) - {""},
        )
        for row in tables.expected("corpus_clean")
    ]
    assert_rows_equal(
        accounts.mention_influence(spark, data_dir),
        brute_force.page_rank(mentions),
        1e-12,
    )
