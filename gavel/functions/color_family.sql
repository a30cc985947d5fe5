SELECT lot_id, color, CASE WHEN starts_with(upper(color), 'BLANCO') THEN 'BLANCO' WHEN starts_with(upper(color), 'NEGRO') THEN 'NEGRO' WHEN starts_with(upper(color), 'GRIS') THEN 'GRIS' WHEN starts_with(upper(color), 'PLATA') THEN 'PLATEADO' WHEN starts_with(upper(color), 'PLATEADO') THEN 'PLATEADO' WHEN starts_with(upper(color), 'ROJO') THEN 'ROJO' WHEN starts_with(upper(color), 'AZUL') THEN 'AZUL' WHEN starts_with(upper(color), 'VERDE') THEN 'VERDE' WHEN starts_with(upper(color), 'AMARILLO') THEN 'AMARILLO' WHEN starts_with(upper(color), 'BEIGE') THEN 'BEIGE' WHEN starts_with(upper(color), 'CAFE') THEN 'CAFE' ELSE 'OTRO' END AS color_family FROM (SELECT DISTINCT * FROM lots) l
