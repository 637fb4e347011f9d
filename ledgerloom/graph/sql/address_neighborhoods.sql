SELECT * FROM requested_neighbors
