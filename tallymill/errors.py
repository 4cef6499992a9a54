"""Exceptions raised for expected job failures."""


class JobError(Exception):
    """A job failed for a reason that the user can fix."""


class DataQualityError(JobError):
    """A strict run found invalid rows that a lenient run would have quarantined."""


class OutputExistsError(JobError, FileExistsError):
    """The output path already exists and overwriting was not requested."""


class StateMismatchError(JobError):
    """Saved state was created with different parameters, from different data or by another writer."""
