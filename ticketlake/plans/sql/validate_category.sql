-- Classifier replies with their validated label.
SELECT product_name, reply, model, replied_at,
  CASE WHEN regexp_replace(reply, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
            IN ('Comida', 'Bebida', 'Lácteos', 'Carne', 'Pescado', 'Fruta', 'Verdura', 'Panadería',
                'Congelados', 'Limpieza', 'Higiene', 'Mascotas', 'Bebé', 'Otros')
       THEN regexp_replace(reply, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
       ELSE 'Otros' END AS label
FROM category_replies
