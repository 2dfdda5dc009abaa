"""How a job tells its caller what happened."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import wraps
from typing import Any, ParamSpec, Self

Arguments = ParamSpec("Arguments")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """The outcome of one run: what it did if it succeeded, and otherwise what stopped it."""

    job: str
    figures: Mapping[str, Any] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the job ran to its end."""
        return self.error is None

    def require_success(self) -> Self:
        """This report, or the job's error raised again."""
        if self.error is not None:
            raise self.error
        return self


def reported(
    job: Callable[Arguments, Mapping[str, Any]],
) -> Callable[Arguments, JobReport]:
    """Make an entry point of a function that returns figures: it logs the outcome and returns a `JobReport`."""

    @wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> JobReport:
        try:
            figures = job(*args, **kwargs)
        except Exception as error:
            log.error("%s failed: %s", job.__name__, error)
            return JobReport(job.__name__, error=error)
        log.info("%s succeeded: %s", job.__name__, figures)
        return JobReport(job.__name__, figures)

    return run
