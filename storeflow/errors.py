"""Exceptions and warnings caused by a job's input, as opposed to cluster failures or bugs."""


class InvalidInputError(ValueError):
    """The input data or a job option is invalid."""


class DuplicateProductError(InvalidInputError):
    """The price list has multiple rows for a product, so a join would duplicate its sales."""


class RepeatedEdgesWarning(UserWarning):
    """Tied customer values produce duplicate quintile edges and uneven bins."""
