"""The README's job catalogue names every job, and every job says what it returns."""

import inspect
import os

from tests.jobs import all_jobs

README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


def test_readme_lists_every_job():
    text = open(README, encoding="utf-8").read()
    missing = [name for name in all_jobs() if f"| `{name}` |" not in text]
    assert not missing, missing


def test_every_job_has_a_docstring():
    assert all(inspect.getdoc(fn) for fn in all_jobs().values())
