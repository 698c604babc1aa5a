"""Operations of a training-data pipeline: filtering, de-duplication, scanning, scoring and tokenising text."""
