"""Run independent checks concurrently, since small Spark jobs spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def in_background(
    request: pytest.FixtureRequest, check: Callable[..., object], *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool for each selected test that uses the requesting fixture.

    Yields the futures, keyed by each test's values for ``param_names``.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    )
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {case: pool.submit(check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
