"""Data-parallel Siamese network training: pairs stay on executors and only weights are exchanged."""
