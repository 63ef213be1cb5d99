SELECT DISTINCT * FROM way_nodes
WHERE highway NOT IN ('footway', 'cycleway', 'path', 'pedestrian', 'steps', 'track', 'service')
  AND access IS DISTINCT FROM 'private'
