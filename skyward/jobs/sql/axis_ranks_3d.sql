-- Dense ranks of complete 3D rows in (x, y, z) and in (y, z) order over the whole table
SELECT set_id, index, x, y, z,
       dense_rank() OVER (ORDER BY x, y, z) - 1 AS rank_xyz,
       dense_rank() OVER (ORDER BY y, z) - 1 AS rank_yz
FROM points_3d WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
