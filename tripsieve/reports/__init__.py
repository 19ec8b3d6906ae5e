"""Reports on trips, messages and the lake. Duplicate rows are counted unless a report states otherwise."""
