"""The command-line runner resolves jobs by module and function name."""

from __future__ import annotations

import pytest

from nordlys.__main__ import resolve
from nordlys.plans import matches


def test_resolves_plan_functions():
    assert resolve("matches.standings") is matches.standings


@pytest.mark.parametrize("bad", ["standings", "os.system", "matches._team_games", "matches.nothing_here"])
def test_rejects_unknown_jobs(bad):
    with pytest.raises(SystemExit):
        resolve(bad)
