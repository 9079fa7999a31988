-- Valid, null and total replies per classifier model.
WITH r AS (
  SELECT model, reply,
    regexp_replace(reply, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
      IN ('Comida', 'Bebida', 'Lácteos', 'Carne', 'Pescado', 'Fruta', 'Verdura', 'Panadería',
          'Congelados', 'Limpieza', 'Higiene', 'Mascotas', 'Bebé', 'Otros') AS ok
  FROM category_replies
)
SELECT model, count(*) AS n_replies, count(*) FILTER (WHERE ok) AS n_valid,
  count(*) FILTER (WHERE reply IS NULL) AS n_null,
  (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS valid_share
FROM r
GROUP BY model
