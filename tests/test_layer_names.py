"""Where each layer's tables are published."""

from __future__ import annotations

import pytest

from autoledger.sources.tables import Warehouse, layer_namespace, publish_layer_names


@pytest.mark.parametrize(
    "layer,target,name",
    [
        ("marts", "prod", "SALES_marts"),
        (" marts ", "prod", "SALES_marts"),
        (None, "prod", "SALES"),
        ("marts", "dev", "SALES"),  # a developer's tables stay together
        (None, "dev", "SALES"),
        ("marts", "PROD", "SALES"),  # the target's name is taken as written
    ],
)
def test_only_production_has_a_namespace_per_layer(layer, target, name):
    assert layer_namespace("SALES", layer, target) == name


def test_tables_lie_in_the_namespace_of_their_layer():
    assert publish_layer_names("P") == {"staging": "P_staging", "intermediate": "P_intermediate", "marts": "P_marts"}
    assert Warehouse(None, "/data/", "P").path("marts", "car_dim") == "/data/P_marts/car_dim"
    assert Warehouse(None, "/data", "P", "dev").path("marts", "car_dim") == "/data/P/car_dim"
