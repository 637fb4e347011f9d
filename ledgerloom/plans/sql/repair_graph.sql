SELECT * FROM graph_repairs
