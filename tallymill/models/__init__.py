"""Models trained on posts, the visitor log and page titles."""
