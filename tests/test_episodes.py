"""Episodes match a day-by-day reference implementation."""

from itertools import groupby
from random import Random

from regvault.functions.parsing import FIRST_DAY, LAST_DAY
from regvault.operators import episodes
from tests.support.tables import assert_same_rows, to_multiset, create_df

SPELLS_SCHEMA = (
    "unit int, name string, value string, start_epoch_days short, stop_epoch_days short"
)


def reference_episodes(unit: int, spells: list[tuple], days: range) -> list[tuple]:
    """Compute the expected episodes day by day. `days` must extend past every stop day."""

    def get_values_on(day: int) -> dict[str, str]:
        active_spells = [
            (start, value, name)
            for name, value, start, stop in spells
            if None not in (value, start)
            and start <= day
            and (stop is None or day <= stop)
        ]
        return {name: value for _, value, name in sorted(active_spells)}

    runs = [
        (values, list(run)) for values, run in groupby(days, get_values_on) if values
    ]
    return [
        (
            unit,
            episode_no,
            run[0],
            None if run[-1] == days[-1] else run[-1],
            name,
            value,
        )
        for episode_no, (values, run) in enumerate(runs, 1)
        for name, value in values.items()
    ]


def test_random_spells_match_reference_across_supported_date_range(spark):
    rng, rows, expected = Random(2), [], []
    for unit in range(400):
        start_day = rng.choice([FIRST_DAY, -30, 16_370, 17_001, LAST_DAY - 59])
        days = [
            *range(start_day, start_day + 60),
            start_day,
            start_day + 59,
            *[None] * 4,
        ]
        spells = [
            (
                rng.choice("ABC"),
                rng.choice([None, "", *"aZé😀￿"]),
                *rng.choices(days, k=2),
            )
            for _ in range(rng.choice([1, 4, 40]))
        ]
        rows += [(unit, *spell) for spell in spells + spells[:2]]
        expected += reference_episodes(unit, spells, range(start_day, start_day + 61))
    assert_same_rows(
        to_multiset(
            episodes.merge_histories(create_df(spark, SPELLS_SCHEMA, rows), ["unit"])
        ),
        expected,
    )


def test_interrupted_spell_resumes_and_adjacent_equal_spells_merge(spark):
    spells = [("JOB", "a", 0, None), ("JOB", "b", 10, 19)]
    spells += [("HOME", "x", 5, 9), ("HOME", "x", 10, 14)]
    result = episodes.merge_histories(
        create_df(spark, SPELLS_SCHEMA, [(1, *s) for s in spells]), ["unit"]
    )
    assert_same_rows(
        to_multiset(result.drop("unit")),
        [
            (1, 0, 4, "JOB", "a"),
            (2, 5, 9, "JOB", "a"),
            (2, 5, 9, "HOME", "x"),
            (3, 10, 14, "JOB", "b"),
            (3, 10, 14, "HOME", "x"),
            (4, 15, 19, "JOB", "b"),
            (5, 20, None, "JOB", "a"),
        ],
    )
    assert episodes.merge_histories(
        create_df(spark, SPELLS_SCHEMA, []), ["unit"]
    ).isEmpty()


def test_skewed_unit_is_pre_aggregated_before_window_functions(spark):
    spells_df = spark.range(400_000).selectExpr(
        "1 AS unit",
        "'A' AS name",
        "lpad(id, 6, '0') AS value",
        "id % 100 AS start_epoch_days",
        "1000 - id % 100 AS stop_epoch_days",
    )
    assert episodes._get_top_spell_per_layer(spells_df, ["unit", "name"]).count() == 200
    result = to_multiset(
        episodes.merge_histories(spells_df, ["unit"]), "episode_no", "value"
    )
    assert_same_rows(result, [(n + 1, str(399_999 - abs(99 - n))) for n in range(199)])
