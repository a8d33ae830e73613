"""Every query with reference SQL returns exactly what the SQL states.

Run on the ``odd`` tables (NULLs, repeated rows and keys, dangling
references) and on the smallest clean scale.
"""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans.sql import available, reference_sql

from tablesupport import bag, data_dir, duck_for

_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    got = getattr(jobs, name)(spark, folder).collect()
    want = _duck(folder).execute(reference_sql(name)).fetchall()
    assert bag(got) == bag(want)
