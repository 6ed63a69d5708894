"""Sources and sinks for posts: topics, the data lake, SQL tables and side outputs."""
