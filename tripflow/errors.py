"""Errors that stop a load before it changes any table."""


class LoadError(RuntimeError):
    """A load was refused; no table was changed."""


class MissingColumnsError(LoadError):
    """A source lacks required columns."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = list(missing)
        super().__init__(f"source {source!r} lacks required column(s): {', '.join(self.missing)}")


class MissingMonthError(LoadError):
    """No trip file exists for a month a run needs."""

    def __init__(self, months: list[str]):
        self.months = list(months)
        super().__init__(f"no trip file for month(s): {', '.join(self.months)}")
