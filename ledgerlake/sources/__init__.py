"""Readers and writers: landing files, the partitioned lake and catalog tables."""
