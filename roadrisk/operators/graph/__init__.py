"""Graph algorithms that process bounded-size subgraphs and merge the results through shuffles."""
