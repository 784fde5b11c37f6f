"""Nearest neighbours against the distances of all pairs."""

import numpy as np
import pytest

from tests import brute
from tests.conftest import data_root
from tidewater.operators.neighbours import nearest
from tidewater.plans import tracks

AXES = ["x", "y", "z"]


def made_up_points(kind: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    if kind == "clusters":  # one dense, one loose, and a few points far from both
        return np.vstack([rng.normal(0, 0.01, (900, 3)), rng.normal(5, 2, (600, 3)),
                          rng.uniform(-500, 500, (9, 3))])
    if kind == "ties":  # many equal points, and planes shared by a third of all
        return np.vstack([np.zeros((700, 3)), np.c_[np.zeros(500), rng.integers(0, 9, (500, 2))],
                          rng.normal(0, 5, (300, 3))])
    return rng.normal(0, 1, ({"few": 4, "one": 1, "none": 0}[kind], 3))


def distances(points: np.ndarray, k: int) -> np.ndarray:
    all_pairs = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1))
    np.fill_diagonal(all_pairs, np.inf)
    return np.sort(all_pairs, axis=1)[:, :min(k, max(len(points) - 1, 0))]


@pytest.mark.parametrize("kind", ["clusters", "ties", "few", "one", "none"])
def test_nearest_matches_all_pairs(spark, kind):
    points = made_up_points(kind)
    df = spark.createDataFrame([(n, *map(float, p)) for n, p in enumerate(points)],
                               "id long, x double, y double, z double")
    rows = nearest(df, AXES, 10).orderBy("id", "rank").collect()
    expected = distances(points, 10)
    assert len(rows) == expected.size
    assert np.allclose([r.distance for r in rows], expected.ravel())
    assert len({(r.id, r.other) for r in rows}) == len(rows)
    assert all(np.isclose(np.linalg.norm(points[r.id] - points[r.other]), r.distance) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_songs_match_all_pairs(spark, folder):
    base = f"{data_root()}/{folder}"
    values: dict[tuple, list[list[float]]] = {}
    place = [brute.TRACK_COLUMNS.index(c) for c in ("tempo", "loudness", "duration_ms")]
    for row in brute.merged_tracks(base):
        if row[0] is not None and row[1] is not None:
            measures = values.setdefault(row[:2], [[], [], []])
            for found, column in zip(measures, place):
                found += [row[column]] * (row[column] is not None)
    songs = {s: [np.mean(m) for m in found] for s, found in values.items() if all(found)}
    scaled = np.array(list(songs.values())) / (10, 3, 30000)
    rows = tracks.tracks_similar(spark, base).collect()
    got = {song: {} for song in songs}
    for r in rows:
        got[r.artist, r.song][r["rank"]] = r.distance
    expected = distances(scaled, 10)
    assert len(rows) == expected.size
    for song, nearest_ones in zip(songs, expected):
        assert np.allclose([got[song][n] for n in range(1, 11)], nearest_ones)
