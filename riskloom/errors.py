"""Exceptions for expected failures that abort a job."""


class JobError(Exception):
    """Base class for errors that abort a job. The message gives the reason."""


class MissingInputError(JobError):
    """An input table, directory or column is missing."""


class QualityGateError(JobError):
    """A batch is empty or fails a data quality check."""


class RegistryError(JobError):
    """The model registry is not in the state that the job requires."""


class ModelError(JobError):
    """A model cannot be fitted or loaded, or fails validation."""


class StaleInputError(JobError):
    """A stored table is out of date with respect to its source data."""


class TopicOrderError(JobError):
    """A directory-backed topic has a gap, so its rows cannot be consumed in publish order."""
