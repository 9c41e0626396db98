"""Run parametrized test cases concurrently, since a small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6


def submit_test_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case` with the parameters of each selected test that uses the calling fixture.

    Intended as a fixture body. Yields the futures, keyed by parameter values.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(THREADS)
    yield {tuple(case.values()): pool.submit(run_case, **case) for case in cases}
    pool.shutdown(cancel_futures=True)
