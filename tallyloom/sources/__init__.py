"""Readers and writers: text folders, typed record loaders and SequenceFiles."""
