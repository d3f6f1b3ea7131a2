WITH held AS (
  SELECT r.*, p.landed_at, substr(sha256(concat_ws('|', coalesce(MunicipalityCode, 'None'), coalesce(DistrictName, 'None'), coalesce(TradePrice, 'None'),
    coalesce(Area, 'None'), coalesce(Period, 'None'), coalesce(BuildingYear, 'None'), coalesce("Type", 'None'))), 1, 32) h
  FROM feed_records r JOIN feed_responses p USING (response_id) WHERE http_status = 200
), newest AS (
  SELECT * FROM held QUALIFY rank() OVER (PARTITION BY h ORDER BY landed_at DESC, response_id DESC) = 1 AND count(*) OVER (PARTITION BY h, response_id) = 1
), fields AS (
  SELECT t.id, n.landed_at, unnest([
    {'f': 'floor_plan', 'o': t.floor_plan, 'n': n.FloorPlan}, {'f': 'structure', 'o': t.structure, 'n': n.Structure},
    {'f': 'land_shape', 'o': t.land_shape, 'n': n.LandShape}, {'f': 'road_direction', 'o': t.road_direction, 'n': n.Direction},
    {'f': 'road_type', 'o': t.road_type, 'n': n.Classification}, {'f': 'city_planning', 'o': t.city_planning, 'n': n.CityPlanning},
    {'f': 'renovation', 'o': t.renovation, 'n': n.Renovation}, {'f': 'remarks', 'o': t.remarks, 'n': n.Remarks}]) x
  FROM transactions t JOIN newest n ON t.source_hash = n.h
)
SELECT id, x.f field, nullif(x.o, '') old_value, nullif(x.n, '') new_value, landed_at FROM fields
WHERE x.n IS NOT NULL AND nullif(x.o, '') IS DISTINCT FROM nullif(x.n, '')
