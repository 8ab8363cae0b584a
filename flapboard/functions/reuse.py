"""Cache column expressions that are expensive to build."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Expression = TypeVar("Expression")


def built_once(build: Callable[[], Expression]) -> Callable[[], Expression]:
    """Cache the result of ``build`` for the lifetime of the SparkContext.

    Each expression node takes several JVM calls to build. The parser has thousands of nodes, so
    rebuilding them would cost a streaming query seconds on every micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))
