"""Exceptions raised when a job's input is invalid."""

from collections.abc import Sequence


class DataError(ValueError):
    """The input data cannot be processed."""


class MissingColumnsError(DataError):
    """The input lacks required columns, which ``columns`` names."""

    def __init__(self, columns: Sequence[str], source: str = "the input"):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


class RuleViolationError(DataError):
    """Rows violate a validation rule that must hold for the entire input."""

    def __init__(self, rule: str, examples: Sequence[object]):
        super().__init__(f"rule {rule!r} is broken, for example by {list(examples)}")
        self.rule = rule
        self.examples = list(examples)
