-- uses: zone_outlines
-- The zones' edges, each from its lower end to its upper end.
SELECT zone_id, xa AS x1, ya AS y1, xb AS x2, yb AS y2 FROM zone_outlines WHERE ya < yb
UNION ALL SELECT zone_id, xb, yb, xa, ya FROM zone_outlines WHERE ya > yb
