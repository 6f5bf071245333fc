"""Check the permutation test against full enumeration and trade costs against hand calculations, on synthetic data."""

from __future__ import annotations

import math
from itertools import permutations, product

import numpy as np
import pytest

from tests.support import assert_same_rows
from tradegrain.analyses import links, trade_costs
from tradegrain.models.permutation import permutation_test
from tradegrain.plans import policy
from tradegrain.sources.literals import literal_table

IMPORTS_SCHEMA = "year int, importer_iso string, exporter_iso string, cmd_code string, primary_value double"
STARTS_SCHEMA = "data_set string, importer_iso string, cmd_code string, start_year int"
DATA_SETS = {"logs": "regulated", "boards": "regulated", "beans": "placebo"}

# A and B form a bloc. C regulates a product that it does not import, and Z has no imports.
LAW_START_YEARS = {
    (importer, code): 2002 for importer in "AB" for code in ("logs", "beans")
}
LAW_START_YEARS |= {
    ("C", "logs"): 2004,
    ("C", "boards"): 2004,
    ("C", "beans"): 2004,
    ("D", "boards"): 2003,
    ("Z", "logs"): 2002,
}


def net_effect(imports, importer_mapping, start_year):
    cells = {
        key: []
        for key in product(("regulated", "placebo"), (start_year, None), (True, False))
    }
    for year, importer, _, code, value in imports:
        cells.get(
            (
                DATA_SETS[code],
                LAW_START_YEARS.get((importer_mapping[importer], code)),
                year >= start_year,
            ),
            [],
        ).append(math.log(value))
    if all(cells.values()):
        return sum(
            math.prod(signs) * np.mean(cell)
            for signs, cell in zip(product((1, -1), repeat=3), cells.values())
        )
    return None


def test_p_values_match_exact_permutation_test(spark):
    rng = np.random.default_rng(1)
    imports = [
        (year, importer, "X", code, rng.lognormal(3, 1))
        for year, importer, code in product(range(2000, 2007), "ABCDEF", DATA_SETS)
        if (importer, code) not in (("C", "boards"), ("F", "beans"))
        and rng.random() < 0.9
    ]
    policy_starts = [
        (DATA_SETS[code], importer, code, year)
        for (importer, code), year in LAW_START_YEARS.items()
    ]
    policy_starts = literal_table(
        spark, [*policy_starts, ("regulated", "E", "logs", None)], STARTS_SCHEMA
    )
    panel_df = links.build_policy_panel(
        literal_table(spark, imports, IMPORTS_SCHEMA), policy_starts
    )
    actual = {
        row.start_year: row
        for row in permutation_test(panel_df, policy_starts).collect()
    }
    assert set(actual) == {2002, 2003, 2004} and actual[2003] == (2003, None, None)

    for start_year in (2002, 2004):
        effects = [
            net_effect(imports, dict(zip("ABCDEF", permutation)), start_year)
            for permutation in permutations("ABCDEF")
        ]
        exact_p = np.mean(
            [
                abs(effect) >= abs(effects[0]) - 1e-9
                for effect in effects
                if effect is not None
            ]
        )
        assert (
            actual[start_year].net_effect == pytest.approx(effects[0])
            and 0 < exact_p < 1
        )
        assert actual[start_year].p_value == pytest.approx(
            exact_p, abs=0.05 * math.sqrt(exact_p * (1 - exact_p))
        )
    assert None in effects
    assert_same_rows(
        permutation_test(panel_df.repartition(5, "year"), policy_starts),
        actual.values(),
    )


def test_trade_costs_match_hand_computed_values(spark):
    """With an elasticity of 1, the tariff equivalent is sqrt(domestic sales product / bilateral trade product) - 1."""
    inputs_by_year = {
        2000: (8, 2, 2, 2, 0),
        2001: (8, 2, 1, 1, 0),
        2002: (8, 0, 1, 1, 0),
        2003: (9, 4, 1, 1, 1),
        2004: (1, 1, 4, 1, 2),
        2005: (1, 1, 1, 0, 2),
    }
    rows = [
        ("boards", 2003, *pair, 1e200, int(pair == "AB"))
        for pair in ("AA", "BB", "AB", "BA")
    ]
    for year, (*weights, num_laws) in inputs_by_year.items():
        policy_flags = 0, 0, int(num_laws > 0), int(num_laws > 1)
        rows += [
            ("logs", year, *pair, kg, flag)
            for pair, kg, flag in zip(("AA", "BB", "AB", "BA"), weights, policy_flags)
        ]
    schema = "item_code string, year int, exporter_iso string, importer_iso string, kg double, policy int"
    expected = [
        ("logs", 2000, "A", "B", 2.0, 2.0, 0, 1.0, None),
        ("logs", 2001, "A", "B", 1.0, 1.0, 0, 3.0, None),
        ("logs", 2002, "A", "B", 1.0, 1.0, 0, None, None),
        ("logs", 2003, "A", "B", 1.0, 1.0, 1, 5.0, 3.0),
        ("logs", 2004, "A", "B", 4.0, 1.0, 2, -0.5, -2.5),
        ("boards", 2003, "A", "B", 1e200, 1e200, 1, 0.0, None),
    ]
    assert_same_rows(
        trade_costs.bilateral_trade_costs(
            literal_table(spark, rows, schema), elasticity=1
        ),
        expected,
    )
