"""Learned models are judged on data they have not seen, and searches against brute force."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from beltline.plans import learning, learning_sql
from beltline.plans.learning import TRAIN_CUTOFF
from beltline.records import GAME_COL, TICK_COL
from tests.builders import history_row
from tests.support import assert_same_rows, collect_dicts, to_sorted_tuples

TRAINING_TIME = TRAIN_CUTOFF - timedelta(days=1)


def products_made(world, condition="true"):
    made = defaultdict(set)
    for row in world.rows(f"FROM ({learning_sql.PRODUCTS_MADE_SQL}) WHERE {condition}"):
        made[row[GAME_COL], row["planet"]].add(row["product"])
    return dict(made)


def build_history(planets):
    """History rows in which each ``(game, planet)`` makes the given products."""
    return [
        history_row(
            TRAINING_TIME,
            unique_game_identifier=game,
            Planet=planet,
            Product=str(product),
        )
        for (game, planet), products in planets.items()
        for product in products
    ]


def test_forecast_beats_repeating_the_previous_reading(sample):
    rows = sample("sf0.01").run(learning.utilization_forecast).toPandas()
    errors = np.sqrt(
        (rows[["predicted", "previous"]].sub(rows.actual, axis=0) ** 2).mean()
    )
    assert len(rows) >= 1000
    assert errors["predicted"] <= 0.97 * errors["previous"]


def test_stall_risk_ranks_stalls_first(sample):
    rows = sample("sf0.1").run(learning.stall_risk).toPandas()
    stalls = rows.stalled.sum()
    others = (~rows.stalled).sum()
    area_under_curve = (
        rows.risk.rank()[rows.stalled].mean() - (stalls + 1) / 2
    ) / others
    assert stalls >= 100 and area_under_curve >= 0.7
    assert rows.risk.mean() == pytest.approx(rows.stalled.mean(), rel=0.25)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (learning.utilization_forecast, learning_sql.FORECAST_CASES_SQL),
        (learning.stall_risk, learning_sql.STALL_CASES_SQL),
    ],
    ids=["forecast", "stall risk"],
)
class TestPredictions:
    def test_every_case_gets_a_share(self, awkward, query, statement):
        rows = to_sorted_tuples(awkward.run(query))
        assert_same_rows([row[:-1] for row in rows], awkward.sql(statement))
        assert rows and all(0 <= row[-1] <= 1 for row in rows)

    def test_a_reading_does_not_see_its_own_outcome(self, world_of, query, statement):
        def predictions(last_output):
            outputs = [*Random(9).choices([0, 20, 40, 60], k=60), 30, last_output]
            rows = [
                history_row(
                    TRAINING_TIME if tick < 50 else TRAIN_CUTOFF,
                    **{
                        TICK_COL: tick,
                        "production_actual": output,
                        "production_theoretical": 60,
                    },
                )
                for tick, output in enumerate(outputs)
            ]
            result = world_of(metric_history=rows).run(query)
            return result.select(TICK_COL, result.columns[-1])

        assert_same_rows(predictions(last_output=0), predictions(last_output=60))

    @pytest.mark.parametrize(
        "readings_before_cut", [0, 3], ids=["no past", "uniform past"]
    )
    def test_a_thin_past_is_no_failure(
        self, world_of, query, statement, readings_before_cut
    ):
        times = [TRAINING_TIME] * readings_before_cut + [TRAIN_CUTOFF] * 2
        world = world_of(
            metric_history=[
                history_row(t, **{TICK_COL: n}) for n, t in enumerate(times)
            ]
        )
        rows = to_sorted_tuples(world.run(query))
        assert len(rows) == world.sql(statement).num_rows
        assert all(0 <= row[-1] <= 1 for row in rows)


def run_and_verify_archetypes(world):
    """The clustering and its sum of distances with a single cluster, once the rows are verified."""
    made = products_made(world)
    rows = world.run(learning.planet_archetypes).toPandas()
    planets = list(zip(rows[GAME_COL], rows.planet))
    assert sorted(planets) == sorted(made)
    assert list(rows.products_made) == [len(made[planet]) for planet in planets]
    assert len(
        {(frozenset(made[p]), a) for p, a in zip(planets, rows.archetype)}
    ) == len(set(map(frozenset, made.values())))
    entries = [
        dict.fromkeys(made[planet], len(made[planet]) ** -0.5) for planet in planets
    ]
    profiles = pd.DataFrame(entries).fillna(0)
    means = profiles.groupby(rows.archetype).transform("mean")
    np.testing.assert_allclose(
        rows.distance, ((profiles - means) ** 2).sum(axis=1), atol=1e-9
    )
    return rows, ((profiles - profiles.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_archetypes_explain_a_good_part_of_the_variety(sample, scale):
    rows, unclustered = run_and_verify_archetypes(sample(scale))
    assert set(rows.archetype) == set(range(6))
    assert rows.distance.sum() <= 0.8 * unclustered


def test_fewer_profiles_than_archetypes(world_of):
    planets = {("a", "1"): "xy", ("b", "1"): "xy", ("b", "2"): "z"}
    rows, _ = run_and_verify_archetypes(world_of(metric_history=build_history(planets)))
    assert rows.distance.sum() == pytest.approx(0)


def assert_near_best_matches(world):
    def jaccard(a, b):
        return len(made[a] & made[b]) / len(made[a] | made[b])

    made, near_best = products_made(world), []
    rows = to_sorted_tuples(world.run(learning.similar_planets))
    assert sorted(row[:2] for row in rows) == sorted(made)
    for game, name, match_game, match_name, similarity in rows:
        best = max(
            (jaccard((game, name), other) for other in made if other[0] != game),
            default=0,
        )
        if best == 0:
            assert (match_game, match_name, similarity) == (None, None, None)
            continue
        assert match_game != game
        assert 0 < similarity == jaccard((game, name), (match_game, match_name))
        near_best += [similarity >= best - 0.1] if best >= 0.5 else []
    assert np.mean(near_best) >= 0.9


def test_matches_are_close_to_the_best_possible(sample):
    assert_near_best_matches(sample("sf0.1"))


def test_matching_large_profiles_twins_and_loners(world_of):
    random = Random(3)
    kinds = [random.sample(range(150), 30) for _ in range(10)]
    mixes = [
        random.sample(random.choice(kinds), random.randint(6, 26)) for _ in range(150)
    ]
    planets = {
        (random.choice("aaabcdef"), str(number)): mix
        for number, mix in enumerate(mixes)
    }
    planets |= {(game, name): ["twin"] for game in "ab" for name in "xy"}
    planets |= {("a", name): ["only here"] for name in "pq"}
    assert_near_best_matches(world_of(metric_history=build_history(planets)))


def run_and_verify_suggestions(world):
    """The suggested products by planet, once their number, novelty and order are verified."""
    made = products_made(world, "before_cut")
    known = set().union(*made.values())
    suggested = defaultdict(list)
    for row in collect_dicts(
        world.run(learning.next_product_suggestions).orderBy("suggestion_rank")
    ):
        suggested[row[GAME_COL], row["planet"]].append(row)
    assert suggested.keys() <= made.keys()
    for planet, own in made.items():
        rows, count = suggested[planet], min(3, len(known - own))
        assert [row["suggestion_rank"] for row in rows] == list(range(1, count + 1))
        assert len({row["product"] for row in rows} & (known - own)) == count
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    return {
        planet: {row["product"] for row in rows} for planet, rows in suggested.items()
    }


def test_suggestions_often_come_true(sample):
    world = sample("sf0.1")
    suggested = run_and_verify_suggestions(world)
    later = products_made(world, "NOT before_cut")
    hits = [
        bool(suggested[planet] & later[planet])
        for planet in suggested.keys() & later.keys()
    ]
    assert len(hits) >= 30 and np.mean(hits) >= 0.4


def test_unrelated_products_fill_up_the_suggestions(world_of):
    planets = {("a", "1"): "vwx", ("a", "2"): "y", ("b", "1"): "v"}
    assert run_and_verify_suggestions(world_of(metric_history=build_history(planets)))[
        "a", "1"
    ] == {"y"}
